"""Tokenises texts into dictionary-encoded words, so expensive work runs once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix64,
)

# A word is a maximal run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts.

    Text ``i`` consists of the ``vocabulary`` entries at ``codes[offsets[i]:offsets[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary entry, over the words of each text."""
        return row_sums(word_values.take(self.codes, axis=0), self.offsets)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Texts must be non-null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = np.asarray(encoded.indices)
    offsets = np.asarray(tokens.offsets, np.int64)
    # Leading or trailing whitespace produces an empty token.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


@dataclass(frozen=True)
class SubwordHasher:
    """Hashes words' character n-grams into buckets, using ``<`` and ``>`` as boundary markers."""

    shortest: int
    longest: int
    bits: int

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def of(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket ids of every word's n-grams and the offsets that delimit the words."""
        padded_words = pc.binary_join_element_wise(
            "<", vocabulary.cast(pa.string()), ">", ""
        )
        joined = get_bytes_and_offsets(padded_words)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        lengths = np.asarray(pc.utf8_length(padded_words), np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        ngram_sizes = range(self.shortest, self.longest + 1)
        counts = {size: np.maximum(lengths - size + 1, 0) for size in ngram_sizes}
        offsets = lengths_to_offsets(sum(counts.values()))

        buckets = np.empty(offsets[-1], np.int32)
        write_offsets = offsets[:-1].copy()
        hashes = mix64(code_points)
        for size in range(1, self.longest + 1):
            if size in counts:
                ngram_hashes = hashes[concat_ranges(starts, counts[size])]
                buckets[concat_ranges(write_offsets, counts[size])] = (
                    ngram_hashes >> np.uint64(64 - self.bits)
                )
                write_offsets += counts[size]
            hashes = mix64(hashes[:-1] + code_points[size:])
        return buckets, offsets

    def totals(
        self, words: EncodedWords, table: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the column sums of ``table`` over each text's n-grams, and the n-gram counts."""
        buckets, offsets = self.of(words.vocabulary)
        sums = [words.totals(row_sums(column[buckets], offsets)) for column in table.T]
        return np.column_stack(sums), words.totals(np.diff(offsets))

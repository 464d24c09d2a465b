"""Partitions phrases (n-grams) into cells of bounded size and counts them one length at a time.

An *entry* is the word sequence starting at one position, and represents all phrases that start
there. Its *head*, the prefix through its first uncommon word, is the partition key that determines
its *section* (hash partition). All occurrences of a phrase therefore go to the same section, and
skew is limited because no head is more frequent than an uncommon word. Phrases made up only of
common words are separate entries, which each task pre-aggregates before the shuffle.

Entries are serialised as text: a line feed and the hex-encoded language, then each head word
preceded by a tab, then each remaining word preceded by a space. Words never contain these bytes.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

# Text is split into segments, and segments into words. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

# Size of the hash filter that flags common words. A collision only makes some entries shorter
# than necessary.
COMMON_WORD_FILTER_SIZE = 1 << 22
# Must match the seed of Spark's xxhash64, which is used to populate the filter.
HASH_SEED = 42

_LINE_FEED, _TAB, _SPACE = b"\n\t "
_LETTER, _GAP, _END = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(WORD_DELIMITERS)], _BYTE_CLASSES[list(SEGMENT_DELIMITERS)] = (
    _GAP,
    _END,
)


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words, in text order.

    For each word, ``codes`` holds its index in ``vocabulary``, ``doc`` its document index, and
    ``room`` the number of words remaining in its segment, including itself.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    doc: np.ndarray
    room: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedWords:
    """Split non-null texts into words, lowercasing ASCII letters only."""
    data, offsets = get_bytes_and_offsets(pc.ascii_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)
    is_letter = byte_classes == _LETTER
    continues_word = np.concatenate([[False], is_letter[1:] & is_letter[:-1], [False]])[
        : len(data) + 1
    ]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_letter & ~continues_word[:-1])
    lengths = np.flatnonzero(is_letter & ~continues_word[1:]) + 1 - starts
    encoded = to_binary_array(
        data[is_letter], lengths_to_offsets(lengths)
    ).dictionary_encode()

    doc_bounds = np.searchsorted(starts, offsets)
    segment_bounds = np.sort(
        np.append(
            doc_bounds, np.searchsorted(starts, np.flatnonzero(byte_classes == _END))
        )
    )
    remaining_words = segment_bounds[1:].repeat(np.diff(segment_bounds)) - np.arange(
        len(starts)
    )
    doc_indices = np.arange(len(texts)).repeat(np.diff(doc_bounds))
    return TokenizedWords(
        encoded.dictionary, np.asarray(encoded.indices), doc_indices, remaining_words
    )


def count_words(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Count the occurrences of each word per ``lang`` in a batch of documents."""
    words = tokenize_words(docs["text"])
    languages = docs["lang"].dictionary_encode()
    keys = np.asarray(languages.indices, np.int64)[words.doc] << 32 | words.codes
    keys, counts = np.unique(keys, return_counts=True)
    word_strings = words.vocabulary.take(keys & 0xFFFFFFFF).cast(pa.string())
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(keys >> 32),
            "phrase": word_strings,
            "count": counts,
        }
    )


def partition_entries(
    docs: pa.RecordBatch,
    common_word_filter: np.ndarray,
    max_words: int,
    sections: int,
    shards: int,
) -> pa.RecordBatch:
    """Return one row per ``cell``, with its distinct ``entries`` and their ``counts``.

    A cell is the subset of a section that comes from the documents of one ``shard``.
    """
    words = tokenize_words(docs["text"])
    languages = docs["lang"].dictionary_encode()
    hex_languages = [name.encode().hex() for name in languages.dictionary.to_pylist()]
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array(hex_languages, pa.binary())]
    )
    word_bytes = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.array(
        [xxhash.xxh64_intdigest(word, HASH_SEED) for word in word_bytes], np.uint64
    )
    starts, head_lengths, lengths = _find_entry_spans(
        common_word_filter[hashes % COMMON_WORD_FILTER_SIZE][words.codes],
        words.room,
        max_words,
    )

    bounds = lengths_to_offsets(lengths + 1)
    codes = words.codes.take(concat_ranges(starts - 1, lengths + 1))
    codes[bounds[:-1]] = (
        len(words.vocabulary) + np.asarray(languages.indices)[words.doc[starts]]
    )
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(b" ", vocabulary, b"").take(codes)
    )
    data = data.copy()
    head_hashes = np.zeros(len(starts), np.uint64)
    for position in range(max_words + 1):
        in_head = np.flatnonzero(head_lengths >= position)
        data[offsets[bounds[in_head] + position]] = _TAB if position else _LINE_FEED
        head_hashes[in_head] = mix64(
            head_hashes[in_head] + hashes[codes[bounds[in_head] + position]]
        )

    cell_ids = (head_hashes % np.uint64(sections)).view(np.int64) * shards
    cell_ids += np.asarray(docs["shard"])[words.doc[starts]]
    # Keep entries with the same head adjacent to improve shuffle compression.
    sort_keys = cell_ids << 16 | (head_hashes >> np.uint64(48)).view(np.int64)
    aggregated = (
        pa.table({"order": sort_keys, "entry": to_binary_array(data, offsets[bounds])})
        .group_by(["order", "entry"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    aggregated = aggregated.take(np.argsort(aggregated["order"].to_numpy()))
    cell_ids, (data, offsets) = aggregated[
        "order"
    ].to_numpy() >> 16, get_bytes_and_offsets(aggregated["entry"])
    bounds = np.append(find_run_starts(cell_ids), len(cell_ids))
    return pa.record_batch(
        {
            "cell": cell_ids[bounds[:-1]],
            "entries": to_binary_array(data, offsets[bounds]),
            "counts": to_binary_array(
                aggregated["count_all"].to_numpy().astype(np.uint32), bounds
            ),
        }
    )


def _find_entry_spans(
    is_common: np.ndarray, remaining_words: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the start index, head length and total length of each entry, in words."""
    remaining_words = np.minimum(remaining_words, max_words)
    spans = []
    active_starts = np.flatnonzero(remaining_words > 1)
    for head_length in range(1, max_words + 1):
        head_continues = is_common[active_starts + head_length - 1]
        finished_starts = active_starts[~head_continues]
        active_starts = active_starts[head_continues]
        spans.append(
            np.broadcast_arrays(
                finished_starts, head_length, remaining_words[finished_starts]
            )
        )
        if head_length > 1:
            spans.append(np.broadcast_arrays(active_starts, head_length, head_length))
        active_starts = active_starts[remaining_words[active_starts] > head_length]
    return np.concatenate(spans, axis=1)


def merge_entries(batches: Iterable[pa.RecordBatch], max_buffer_bytes: int) -> pa.Table:
    """Merge a cell's batches into a table of ``entry``, ``count`` and ``asked``.

    An input count of 0 marks a lookup request and sets ``asked``. Duplicate entries are aggregated
    whenever the buffer exceeds ``max_buffer_bytes``, so a phrase emitted by every task does not
    inflate the cell.
    """
    pa.default_memory_pool().release_unused()
    buffered = []
    for batch in batches:
        data = get_bytes_and_offsets(batch["entries"])[0]
        counts = (
            get_bytes_and_offsets(batch["counts"])[0].view(np.uint32).astype(np.int64)
        )
        entries = to_binary_array(
            data, np.append(np.flatnonzero(data == _LINE_FEED), len(data))
        )
        buffered.append(
            pa.table({"entry": entries, "count": counts, "asked": counts == 0})
        )
        if sum(table.nbytes for table in buffered) > max_buffer_bytes:
            groups = pa.concat_tables(buffered).group_by("entry", use_threads=False)
            aggregated = groups.aggregate([("count", "sum"), ("asked", "any")])
            buffered = [
                aggregated.rename_columns({"count_sum": "count", "asked_any": "asked"})
            ]
            max_buffer_bytes = max(max_buffer_bytes, 2 * aggregated.nbytes)
    return pa.concat_tables(buffered)


def count_phrases(
    entries: pa.Table, support_col: str, min_support: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the phrases whose ``support_col`` sums to at least ``min_support``, and their counts.

    Phrases are extended one word at a time, pruning prefixes below ``min_support`` as in Apriori.
    They are returned in the serialised entry format and include single-word heads.
    """
    data, offsets = get_bytes_and_offsets(entries["entry"])
    bounds = np.append(
        np.flatnonzero((data == _LINE_FEED) | (data == _SPACE)), len(data)
    )
    tokens = to_binary_array(data, bounds)
    entry_starts = np.append(
        np.flatnonzero(data[bounds[:-1]] == _LINE_FEED), len(tokens)
    )
    counts = entries["count"].to_numpy()
    support = entries[support_col].to_numpy()

    active = np.arange(entries.num_rows)
    positions = entry_starts[:-1]
    phrase_ids = np.zeros(len(active), np.int64)
    results = [np.zeros((3, 0), np.int64)]
    while len(active):
        token_ids = np.asarray(tokens.take(positions).dictionary_encode().indices)
        phrase_ids = np.asarray(
            pa.array(phrase_ids << 32 | token_ids).dictionary_encode().indices, np.int64
        )
        has_support = np.bincount(phrase_ids, support[active]) >= min_support
        totals, representatives = np.zeros((2, len(has_support)), np.int64)
        np.add.at(totals, phrase_ids, counts[active])
        representatives[phrase_ids] = np.arange(len(active))
        selected = representatives[has_support]
        results.append(
            [
                offsets[active[selected]],
                bounds[positions[selected] + 1],
                totals[has_support],
            ]
        )
        extendable = np.flatnonzero(
            has_support[phrase_ids] & (positions + 1 < entry_starts[active + 1])
        )
        active = active[extendable]
        positions = positions[extendable] + 1
        phrase_ids = phrase_ids[extendable]
    starts, ends, totals = np.concatenate(results, axis=1)
    return (
        to_binary_array(
            data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        ),
        totals,
    )

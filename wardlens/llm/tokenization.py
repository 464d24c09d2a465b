"""Encodes texts as token ids using a Hugging Face ``tokenizers`` file."""

import functools
import os
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlens.llm.arrays import get_bytes_and_offsets
from wardlens.llm.words import split_words

CACHE_BYTES = 48 << 20
# Bytes of text per encode call. Each call scans the whole cache, so batching amortizes the cost.
ENCODED_BYTES = 3 << 20

# Latin-1 letters, and punctuation that can trail a word without being part of it.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_TRAILING_PUNCTUATION = '!"#$%&()*+,./:;?'

# Synthetic text with whitespace, case, accents and punctuation that could make a word's
# tokenization depend on its context.
_PROBE_TEXT = (
    " The quick, BROWN fox's den:  it isn't\tthere!?\r\n\nof the New York times. 12 345 a1b"
    f" cafe\u0301 \u0301e ΟΔΟΣ. 漢字 x\u00a0y\x0bz\x0c... zzqx;) {_LETTERS} end "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Encodes full texts without special tokens, truncation or padding.

    A tokenizer that ignores case and whitespace gives a word the same ids in any context, so each
    distinct word is encoded once and cached. A probe text checks whether this holds; if not, the
    texts are passed to the tokenizer unchanged.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _WordCache(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(f"a{token.content} {token.content}." for token in added_tokens),
            ]
        )
        self.by_word = all(
            map(np.array_equal, self._by_word(probe), self._by_text(probe))
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and text offsets."""
        ids, offsets = self._by_word(texts) if self.by_word else self._by_text(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [_encode(self._tokenizer, text) for text in texts.to_pylist()]
        data, offsets = get_bytes_and_offsets(pa.array(encoded, pa.large_binary()))
        return data.view(np.uint32), offsets // 4

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        has_trailing_punct = pc.match_substring_regex(
            words.vocabulary, f"^[{_LETTERS}]+[{_TRAILING_PUNCTUATION}]+$"
        )
        stems = pc.if_else(
            has_trailing_punct,
            pc.ascii_rtrim(words.vocabulary, _TRAILING_PUNCTUATION),
            words.vocabulary,
        )
        suffixes = pc.utf8_ltrim(
            pc.if_else(has_trailing_punct, words.vocabulary, ""), _LETTERS
        )
        pieces = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        ids = self._known.ids_of(pieces.dictionary).take(pieces.indices)
        encoded = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        data, offsets = get_bytes_and_offsets(encoded.take(words.codes))
        return data.view(np.uint32), offsets[words.offsets] // 4


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


class _WordCache:
    """Cache of words and their packed token ids, stored as two Arrow arrays.

    Normalization and pre-tokenization dominate the cost of a tokenizer call. Purely alphabetic
    words need no splitting and can be normalized per character, so they go directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._spelling = {}
        if tokenizer.normalizer and tokenizer.pre_tokenizer:
            for letter in _LETTERS:
                normalized = tokenizer.normalizer.normalize_str(letter)
                parts = tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
                self._spelling[ord(letter)] = "".join(part for part, _ in parts)

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids for distinct words, encoding and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            older_half = slice(len(self._words) // 2)
            self._words, self._ids = self._words[older_half], self._ids[older_half]
        query_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices.drop_null()] = pc.indices_nonzero(
            query_indices.is_valid()
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_each(misses)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        alpha_mask = np.asarray(
            pc.match_substring_regex(words, f"^[{_LETTERS}]+$")
        ).tolist()
        encoded = [
            (
                array(
                    "I",
                    [token.id for token in tokenize(word.translate(translation_table))],
                ).tobytes()
                if is_alpha
                else _encode(self._tokenizer, word)
            )
            for word, is_alpha in zip(np.asarray(words).tolist(), alpha_mask)
        ]
        return pa.array(encoded, pa.binary())


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

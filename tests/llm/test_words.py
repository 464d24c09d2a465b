"""Tests that batched word splitting, subword hashing and tokenization match per-text results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import make_edge_case_rows, reference_token_ids, split
from wardlens.llm.tokenization import Encoder, resolve_tokenizer_path
from wardlens.llm.words import SubwordHasher, split_words
from wardlens.llm.workers import GroupBatcher, slices

TEXT_FRAGMENTS = [
    *"aAzÉßÿ×İΣ漢😀'.,!?;:#1 \t\n\x0b\x1c\x85\xa0 ́̌",
    "'s",
    "J",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(4_000)
    ]
    return [text or "" for _, text in make_edge_case_rows()] + random_texts


def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(split, texts))


def test_ngrams_share_a_bucket_if_and_only_if_equal():
    vocabulary = ["banana", "ana", "é", "", "😀é😀"]
    buckets, offsets = SubwordHasher(2, 4, 30).of(pa.array(vocabulary))
    delimited_words = [f"<{word}>" for word in vocabulary]
    ngrams = [
        [w[i : i + n] for n in (2, 3, 4) for i in range(len(w) - n + 1)]
        for w in delimited_words
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(zip(flat_ngrams, buckets)))
        == len(set(flat_ngrams))
        == len(set(buckets))
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_tokenizers_library(texts, name, by_word):
    with open(resolve_tokenizer_path(name), encoding="utf-8") as file:
        encoder = Encoder(file.read())
    assert encoder.by_word == by_word
    ids, offsets = encoder.encode(pa.array(texts), 7)
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(texts, 7, name)


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")


def test_slices_cover_all_items_and_end_after_oversized_item():
    assert slices(np.array([4, 4, 4, 50, 0, 3]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]


def test_regroup_keeps_each_key_in_one_batch_and_bounds_batch_size():
    keys = np.sort(np.random.default_rng(0).integers(0, 200, 1_000))
    rows = pa.record_batch({"key": keys, "text": ["0123456789"] * len(keys)})
    batches = list(
        GroupBatcher("key", 500).regroup(rows[i : i + 77] for i in range(0, 1_000, 77))
    )
    assert pa.concat_batches(batches).equals(rows)
    assert sum(len(batch["key"].unique()) for batch in batches) == len(set(keys))
    assert max(batch.num_rows for batch in batches) < 80

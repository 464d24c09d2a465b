"""Test that phrase mining matches brute-force counting regardless of how the corpus is sharded."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import make_edge_case_rows, sort_rows, with_conflicting_columns
from tests.support import assert_same_rows, get_sample_folder
from wardlens.llm import collocations, jobs, phrase_cells
from wardlens.llm.definitions import TOP_COLLOCATIONS

WORDS = ["a", "A", "b", "É", "é", "of", "the", "漢字", "x\x00y", "it's", " ", "\x1f"]
SEPARATORS = [*" " * 30, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]


def make_corpus(seed: int, num_docs: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(WORDS))]

    def make_text() -> str:
        num_words = rng.randrange(90)
        sampled_words = rng.choices(
            [*WORDS, "New York Stock Exchange"], [*weights, 0.1], k=num_words
        )
        return "".join(word + rng.choice(SEPARATORS) for word in sampled_words).rstrip()

    return [
        (rng.choice(["en", "en", "und", None, "", "d e\n"]), make_text())
        for _ in range(num_docs)
    ]


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "lang string, text string")


def count_all_phrases(rows: list[tuple], max_words: int = 4) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                for start in range(len(words) - size + 1):
                    counts[
                        "und" if lang is None else lang,
                        " ".join(words[start : start + size]),
                    ] += 1
    return counts


def brute_force_collocations(
    rows: list[tuple], support: int, top_k: int
) -> list[tuple]:
    counts, ranked = count_all_phrases(rows), []
    for lang in {lang for lang, _ in counts}:
        freqs = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }
        total_words = sum(count for phrase, count in freqs.items() if " " not in phrase)
        candidates, scored = [
            phrase
            for phrase, count in freqs.items()
            if " " in phrase and count >= support
        ], []
        for phrase in candidates:
            words, count = phrase.split(" "), freqs[phrase]
            split_counts = [
                (freqs[" ".join(words[:k])], freqs[" ".join(words[k:])])
                for k in range(1, len(words))
            ]
            weakest_split = min(
                split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
            )
            superphrases = {
                other for other in candidates if f" {phrase} " in f" {other} "
            } - {phrase}
            if not any(100 * freqs[other] >= 80 * count for other in superphrases):
                scored.append(
                    (
                        phrase,
                        count,
                        *weakest_split,
                        total_words,
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(ranked)


@pytest.mark.parametrize(
    ("support", "longest", "shards", "cell_bytes"),
    [(6, 4, 3, 1 << 20), (6, 4, 3, 500), (4, 5, 7, 30), (1, 2, 1, 2_000)],
)
def test_all_frequent_phrases_are_counted_exactly(
    spark, support, longest, shards, cell_bytes
):
    rows = make_corpus(cell_bytes)
    result_df = collocations.find_frequent_phrases(
        table(spark, rows), support, longest, shards, cell_bytes
    )
    expected = [
        (*key, count)
        for key, count in count_all_phrases(rows, longest).items()
        if count >= support
    ]
    assert sort_rows(result_df.drop("n").collect()) == sorted(expected)


def test_edge_cases_ties_and_conflicting_columns_match_brute_force(spark):
    rows = [
        *make_corpus(1),
        *((None, text) for _, text in make_edge_case_rows()),
        ("fr", "la " * 5_000),
    ] * 2
    scored_df = collocations.mine_collocations(
        with_conflicting_columns(table(spark, rows)), support=8
    )
    top_df = collocations.select_top_collocations(scored_df, 40)
    columns = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    assert sort_rows(top_df.select(*columns).collect()) == brute_force_collocations(
        rows, 8, 40
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", ". ,"), ("en", "one")]]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert collocations.mine_collocations(table(spark, rows), support=1).isEmpty()


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = {"p": 2**62 + 1, "q": 2**62 + 3, "p q": 2**62}
    frequent_df = spark.createDataFrame(
        [("en", phrase, count, 0) for phrase, count in counts.items()],
        "lang string, phrase string, count long, n long",
    )
    assert collocations.score_phrases(frequent_df).first().score == 999_999


def test_frequent_phrase_meets_local_support_in_at_least_one_shard():
    rng = random.Random(0)
    for _ in range(2_000):
        shard_sizes, support = [
            rng.randrange(50) for _ in range(rng.randint(1, 40))
        ], rng.randint(1, 60)
        assert (
            sum(
                local_support - 1
                for local_support in collocations.compute_local_supports(
                    support, shard_sizes
                )
            )
            < support
        )
    assert collocations.compute_local_supports(30, [500, 250, 250]) == [15, 8, 8]


def test_hot_phrase_does_not_skew_cell_sizes():
    texts = [
        " ".join(f"of the {doc_id}x{i} y{doc_id}x{i}" for i in range(50))
        for doc_id in range(400)
    ]
    batch = pa.record_batch({"lang": ["en"] * 400, "shard": [0] * 400, "text": texts})
    common_word_filter = np.zeros(phrase_cells.COMMON_WORD_FILTER_SIZE, bool)
    for word in ("of", "the"):
        digest = xxhash.xxh64_intdigest(word, phrase_cells.HASH_SEED)
        common_word_filter[digest % phrase_cells.COMMON_WORD_FILTER_SIZE] = True
    cells = phrase_cells.partition_entries(
        batch, common_word_filter, 4, sections=32, shards=1
    )
    cell_sizes = [len(entries) for entries in cells["entries"].to_pylist()]
    assert max(cell_sizes) < 1.3 * sum(cell_sizes) / 32


def test_common_word_hashes_match_between_python_and_spark(spark):
    word_counts_df = spark.createDataFrame(
        [("漢字", 9), ("rare", 1)], "phrase string, count long"
    )
    digest = xxhash.xxh64_intdigest("漢字".encode(), phrase_cells.HASH_SEED)
    set_bits = np.flatnonzero(collocations.build_common_word_filter(word_counts_df, 5))
    assert set_bits.tolist() == [digest % phrase_cells.COMMON_WORD_FILTER_SIZE]


def test_job_matches_reference_sql(spark):
    sf_dir = get_sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{sf_dir}/documents.parquet").to_view("documents")
    expected = connection.sql(TOP_COLLOCATIONS).to_arrow_table()
    assert expected.num_rows > 100
    assert_same_rows(jobs.top_collocations(spark, sf_dir).toArrow(), expected)

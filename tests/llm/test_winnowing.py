"""Tests that winnowing fingerprints match a sequential reference and meet the detection guarantee."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows
from wardlens.llm.winnowing import (
    GRAM_SIZE,
    POSITION_BITS,
    WINDOW_SIZE,
    fingerprint_documents,
    jaccard_similarity,
    winnow,
)


def rotate_left(value: int, bits: int) -> int:
    return (value << bits | value >> 64 - bits) % 2**64


def reference_fingerprints(
    text: str, gram_size: int, window_size: int
) -> list[tuple[int, int]]:
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), 42) for token in text.split()
    ]
    rolling_hash, gram_hashes = 0, []
    for i, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (
                rotate_left(token_hashes[i - gram_size], gram_size)
                if i >= gram_size
                else 0
            )
        )
        if i + 1 >= min(gram_size, len(token_hashes)):
            gram_hashes.append(
                (rolling_hash - (rolling_hash >> 63 << 64)) >> POSITION_BITS
            )
    selected_positions = {
        min(
            range(start, min(start + window_size, len(gram_hashes))),
            key=lambda i: (gram_hashes[i], -i),
        )
        for start in range(max(len(gram_hashes) - window_size + 1, bool(gram_hashes)))
    }
    return [(gram_hashes[i], i) for i in sorted(selected_positions)]


@pytest.mark.parametrize(("gram", "window"), [(GRAM_SIZE, WINDOW_SIZE), (1, 1), (5, 7)])
def test_fingerprints_match_reference_with_many_ties(spark, gram, window):
    rng = random.Random(gram)
    texts = [" ".join(rng.choices("ab", k=count)) for count in range(40)]
    rows = list(enumerate([*texts, "a " * 30, random_text(rng, 500)]))
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, rows), gram, window
    )
    expected = [(i, reference_fingerprints(text, gram, window)) for i, text in rows]
    assert collect_sorted_rows(fingerprints_df, "doc_id", "marks") == expected


def test_detects_and_locates_shared_span_of_guaranteed_length(spark):
    rng = random.Random(0)
    length = GRAM_SIZE + WINDOW_SIZE - 1
    rows = []
    for pair_id in range(150):
        shared_span = [f"shared{pair_id}x{i}" for i in range(length)]
        for prefix_length in (20, 27):
            rows.append(
                (
                    len(rows),
                    " ".join(words(rng, prefix_length) + shared_span + words(rng, 20)),
                )
            )
    fingerprints = collect_sorted_rows(
        fingerprint_documents(make_documents_df(spark, rows)), "doc_id", "marks"
    )
    for (_, first), (_, second) in zip(fingerprints[::2], fingerprints[1::2]):
        assert {(value, position + 7) for value, position in first} & set(second)


def test_jaccard_similarity_tracks_overlap_even_without_whitespace(spark):
    rng = random.Random(1)
    a, b, c = (random_text(rng, 2_000) for _ in range(3))
    x, y, z = (
        "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(2_000))
        for _ in range(3)
    )
    pairs = [
        (a, a),
        (a, b),
        (f"{a} {b}", f"{a} {c}"),
        (x + y, z[1:] + x),
        (None, ""),
        (None, a),
    ]
    similarity = jaccard_similarity(winnow(F.col("one")), winnow(F.col("other")))
    actual = spark.createDataFrame(pairs, ["one", "other"]).select(similarity).collect()
    assert [row[0] for row in actual] == pytest.approx(
        [1, 0, 1 / 3, 1 / 3, 1, 0], abs=0.03
    )


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark, output):
    with_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows())
    ).write.parquet(output)
    fingerprints_df = fingerprint_documents(spark.read.parquet(output))
    assert sort_rows(
        (row.doc_id, bool(row.marks), row.rank) for row in fingerprints_df.collect()
    ) == sort_rows(
        (doc_id, bool((text or "").strip()), "mine")
        for doc_id, text in make_edge_case_rows()
    )
    plan = fingerprints_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert fingerprint_documents(make_documents_df(spark, [])).count() == 0

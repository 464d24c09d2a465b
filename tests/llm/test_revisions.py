"""Tests that each row is paired with the next, across range partitions and with wraparound."""

import hashlib
import random

from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from wardlens.llm.revisions import compare_revisions, with_next_text


def compare_with_edited(docs_df, edited_col: str):
    return compare_revisions(
        with_next_text(docs_df).withColumn("edited", F.col(edited_col))
    )


def test_edited_and_next_similarity_match_when_edit_is_next_text(spark):
    rng = random.Random(0)
    rows = sorted(
        (i, random_text(rng, 12) + " the end" * 9)
        for i in rng.sample(range(-900, 900), 300)
    )
    comparison_df = compare_with_edited(
        make_documents_df(spark, rng.sample(rows, 300)), "next_text"
    )
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for _, text in rows[1:] + rows[:1]
    ]
    assert collect_sorted_rows(
        comparison_df.selectExpr("doc_id", "edited_sha256", "near_edited = near_next")
    ) == [(doc_id, digest, True) for (doc_id, _), digest in zip(rows, digests)]


def test_handles_edge_case_rows_long_texts_conflicting_columns_and_empty_input(spark):
    comparison_df = compare_with_edited(
        with_conflicting_columns(make_documents_df(spark, make_edge_case_rows())),
        "text",
    )
    actual_df = comparison_df.selectExpr(
        "doc_id", "n_chars", "fingerprint = edited_fingerprint"
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (i, len(text or ""), True) for i, text in make_edge_case_rows()
    )
    assert compare_with_edited(make_documents_df(spark, []), "text").isEmpty()

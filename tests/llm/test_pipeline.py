"""End-to-end tests that each pipeline stage feeds the next and handles edge-case rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    make_edge_case_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs, packing
from wardlens.sources.scratch import materialize
from wardlens.sources.store import Store

# A made-up word that stands in for toxic content.
TOXIC_SUFFIX = " zarkwaffle" * 4


def make_pipeline_input(spark, rows: list[tuple]):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string")
    null_string = F.lit(None).cast("string")
    return docs_df.withColumns(
        {
            "lang": null_string,
            "source": null_string,
            "n_chars": F.length("text").cast("long"),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    texts = [random_text(rng, 100) + TOXIC_SUFFIX * (i % 5 == 0) for i in range(150)]
    texts += [
        texts[1] + " and so on",
        f"Own words,{texts[2][:300]}own end",
        texts[3][:200],
    ]
    make_pipeline_input(spark, list(enumerate(texts))).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def run_stages(spark, docs_df, folder: str) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, folder))
        )
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    return results


def test_removes_toxic_and_duplicate_content_and_keeps_clean_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    non_toxic_df, deduplicated_df, span_deduplicated_df, mixed_df, packed_df = (
        run_stages(spark, docs_df, folder)
    )
    clean_df = docs_df.filter("doc_id % 5 != 0 OR doc_id = 150")
    assert collect_sorted_rows(non_toxic_df) == collect_sorted_rows(clean_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        clean_df.filter("doc_id != 150")
    )
    trimmed_row = (151, "Own words,own end", None, None, 17)
    assert collect_sorted_rows(span_deduplicated_df) == [
        *collect_sorted_rows(clean_df.filter("doc_id < 150")),
        trimmed_row,
    ]
    assert set(collect_sorted_rows(mixed_df)) == set(
        collect_sorted_rows(span_deduplicated_df)
    )
    assert abs(mixed_df.count() - 1.5 * span_deduplicated_df.count()) <= 1
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        mixed_df, "doc_id"
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(packed_df)


def test_written_sequences_match_tokenized_clean_texts(spark, folder, output):
    pieces = corpus_pipeline.run(spark, folder, output).collect()
    store = Store(spark, output)
    sequences = store.read("sequences").collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequences
    }
    doc_ids, texts = zip(
        *collect_sorted_rows(store.read("documents"), "doc_id", "text")
    )
    assert "Own words,own end" in texts and not any(
        TOXIC_SUFFIX in text for text in texts
    )
    assert sorted(
        (
            piece.doc_id,
            ids_by_sequence[piece.sequence_id][piece.offset :][: piece.length].tolist(),
        )
        for piece in pieces
    ) == list(zip(doc_ids, reference_token_ids(texts, 2)))
    expected_copies = [
        (doc_id, doc_ids[:i].count(doc_id)) for i, doc_id in enumerate(doc_ids)
    ]
    assert sorted((piece.doc_id, piece.copy) for piece in pieces) == expected_copies


def test_copy_index_follows_position_even_with_null_doc_id(spark):
    rows = [(7, 0, 2, 0), (7, 0, 1, 5), (7, 9, 1, 0), (None, 0, 3, 4), (None, 0, 3, 0)]
    placed_df = spark.createDataFrame(
        rows, "doc_id long, start long, sequence_id long, offset long"
    )
    indexed_df = packing.add_copy_index(placed_df.withColumn("copy", F.lit("mine")))
    assert [copy for *_, copy in collect_sorted_rows(indexed_df)] == [0, 1, 0, 1, 0]
    assert packing.add_copy_index(placed_df.limit(0)).isEmpty()


def test_document_copies_rarely_share_a_sequence(spark):
    docs_df = jobs.read_table(spark, get_sample_folder("sf0.01"), "documents")
    placements = collect_sorted_rows(
        jobs.pack_documents(docs_df.union(docs_df)), "doc_id", "start", "sequence_id"
    )
    assert len(placements) - len(set(placements)) <= 0.05 * len(placements) / 2


def test_all_stages_handle_edge_case_rows(spark, folder):
    results = run_stages(
        spark,
        with_conflicting_columns(make_pipeline_input(spark, make_edge_case_rows())),
        folder,
    )
    assert [result.count() for result in results[:3]] == [15, 13, 13]
    assert set(collect_sorted_rows(results[3], "size", "kept", "doc", "copies")) == {
        ("mine",) * 4
    }
    assert results[4].filter("start = 0").count() == results[3].count()


def test_all_stages_handle_empty_input(spark, folder):
    assert all(
        result.isEmpty()
        for result in run_stages(spark, make_pipeline_input(spark, []), folder)
    )

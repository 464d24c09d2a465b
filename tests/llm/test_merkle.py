"""Test manifests against an in-memory Merkle tree, and versions against a full rebuild."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    random_text,
    with_conflicting_columns,
)
from wardlens.llm import jobs, merkle

DOCUMENT_SCHEMA = (
    "doc_id long, source string, lang string, n_chars long, text string, shown string"
)


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def reference_leaf_digest(*values) -> str:
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_tree_levels(nodes: list[str]) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_tree_levels(
            [digest(*nodes[start : start + 8]) for start in range(0, len(nodes), 8)]
        ),
    ]


def get_proof_siblings(levels: list[list[str]], index: int) -> list[tuple[str, str]]:
    if len(levels) == 1:
        return []
    group_start = index - index % 8
    siblings = "".join(levels[0][group_start:index]), "".join(
        levels[0][index + 1 : group_start + 8]
    )
    return [siblings, *get_proof_siblings(levels[1:], index // 8)]


def reference_audit(rows: list[tuple]) -> list[tuple]:
    """Compute the expected ``audit_documents`` output for rows matching ``DOCUMENT_SCHEMA``."""
    rows = sorted(
        rows,
        key=lambda row: (row[0] is not None, row[0], reference_leaf_digest(*row[:5])),
    )
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    language_groups = [
        [row for row in rows if row[2] == language] for language in languages
    ]
    subtrees = [
        build_tree_levels([reference_leaf_digest(*row[:5]) for row in group])
        for group in language_groups
    ]
    top_tree = build_tree_levels([subtree[-1][0] for subtree in subtrees])
    audit_rows = []
    for subtree_index, (group, subtree) in enumerate(zip(language_groups, subtrees)):
        for leaf_index, row in enumerate(group):
            path = get_proof_siblings(subtree, leaf_index) + get_proof_siblings(
                top_tree, subtree_index
            )
            computed_hash = reference_leaf_digest(*row[:4], row[5])
            root = top_tree[-1][0]
            for left, right in path:
                computed_hash = digest(left, computed_hash, right)
            proof = digest(*(left + right for left, right in path))
            audit_rows.append(
                (
                    row[0],
                    subtree[0][leaf_index],
                    subtree[-1][0],
                    root,
                    proof,
                    computed_hash,
                    computed_hash == root,
                )
            )
    return sort_rows(audit_rows)


def make_corpus(sizes: dict[str | None, int]) -> list[tuple]:
    """Generate rows per language, corrupting ``shown`` where the id is a multiple of three."""
    rng = random.Random(len(sizes))
    doc_ids = iter(rng.sample(range(-(10**6), 10**6), sum(sizes.values())))
    rows = [
        (next(doc_ids), "web", lang, 9, random_text(rng, 3))
        for lang in sizes
        for _ in range(sizes[lang])
    ]
    return [(*row, row[4] + "!" * (row[0] % 3 == 0)) for row in rows]


def audit(spark, rows: list[tuple]) -> list[tuple]:
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    return sort_rows(jobs.audit_documents(docs, {"text": F.col("shown")}).collect())


@pytest.mark.parametrize(
    "sizes",
    [
        {"en": 1},
        {
            "en": 4_097,
            None: 512,
            "": 513,
            "É": 1,
            "Z": 8,
            "a": 9,
            "-": 64,
            "*": 65,
            "😀": 2,
        },
        {f"l{i}": 1 + i % 2 for i in range(520)},
    ],
)
def test_digests_and_proofs_match_reference_tree(spark, sizes):
    assert audit(spark, make_corpus(sizes)) == reference_audit(make_corpus(sizes))


def test_nulls_duplicates_and_long_texts_match_reference_tree(spark):
    rows = [
        (
            doc_id,
            None if i % 2 else "漢",
            [None, "en"][i % 3 > 0],
            text and len(text) or None,
            text,
        )
        for i, (doc_id, text) in enumerate(make_edge_case_rows())
    ] * 2
    tampered_rows = [
        (*row, None if row[0] == 4 else row[4] and row[4].upper()) for row in rows
    ]
    assert audit(spark, tampered_rows) == reference_audit(tampered_rows)


def test_empty_corpus_has_no_root_and_no_rows(spark):
    manifest = merkle.build_manifest(spark.createDataFrame([], DOCUMENT_SCHEMA))
    assert (
        manifest.root() is None
        and manifest.audit().isEmpty()
        and manifest.nodes().isEmpty()
    )


def test_version_copies_one_path_and_matches_full_rebuild(spark):
    docs = spark.createDataFrame(make_corpus({"de": 70, "en": 150}), DOCUMENT_SCHEMA)
    manifest = merkle.build_manifest(docs, {"text": F.col("shown")}, block_levels=1)
    nodes_df = manifest.nodes()
    versions_df = manifest.versions().cache()
    expected_counts = sort_rows(
        docs.filter("text != shown").select("doc_id", F.lit(5)).collect()
    )
    assert sort_rows(versions_df.groupBy("doc_id").count().collect()) == expected_counts

    is_target_doc = F.col("doc_id") == expected_counts[7][0]
    edited_df = docs.withColumn(
        "text", F.when(is_target_doc, F.col("shown")).otherwise(F.col("text"))
    )
    version_nodes = sort_rows(
        merkle.resolve_version_nodes(
            nodes_df, versions_df.filter(is_target_doc)
        ).collect()
    )
    assert version_nodes == sort_rows(
        merkle.build_manifest(edited_df).nodes().collect()
    )
    assert len(set(version_nodes) - set(sort_rows(nodes_df.collect()))) == 5


def test_verifies_delivery_using_only_stored_proofs_and_root(spark, output):
    rows = [
        (i, "web", ["en", "de", None][i % 3], 6, f"text {i}", None) for i in range(60)
    ]
    rows += [rows[4], (None, None, None, None, None, None)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    manifest.proofs().write.parquet(output)
    proofs_df = spark.read.parquet(output)

    # Simulate tampering: drop doc 0, edit 1 and 2, duplicate 3 and insert 99. Forge the proofs to
    # match: point the proof for doc 2 at the edited leaf, and duplicate every proof.
    edited_rows = [(*rows[i][:4], "edited", None) for i in (1, 2)]
    delivered_df = spark.createDataFrame(
        [*edited_rows, rows[3], *rows[3:], (99, *rows[9][1:])], DOCUMENT_SCHEMA
    )
    forged_leaf = F.when(
        F.col("doc_id") == 2, reference_leaf_digest(*edited_rows[1][:5])
    ).otherwise(F.col("leaf"))
    forged_proofs_df = proofs_df.union(proofs_df).withColumn("leaf", forged_leaf)
    result_df = merkle.verify_delivery(
        with_conflicting_columns(delivered_df), forged_proofs_df, manifest.root()
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        [
            (0, 1, 0, 0, "missing"),
            (1, 1, 1, 0, "altered"),
            (2, 0, 1, 0, "unlisted"),
            (3, 1, 2, 1, "altered"),
            (4, 2, 2, 2, "intact"),
            (99, 0, 1, 0, "unlisted"),
            *((doc_id, 1, 1, 1, "intact") for doc_id in [None, *range(5, 60)]),
        ]
    )
    assert merkle.verify_delivery(
        delivered_df.limit(0), proofs_df.limit(0), None
    ).isEmpty()

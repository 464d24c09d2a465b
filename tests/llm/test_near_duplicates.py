"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import itertools
import random

import duckdb
import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    random_text,
    split,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_folder
from wardlens.llm import definitions, jobs, near_duplicates
from wardlens.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardlens.llm.superminhash import (
    SIGNATURE_SIZE,
    compute_band_keys,
    choose_rows_per_band,
    compute_signatures,
)


def brute_force_groups(rows: list[tuple], config: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        tokens = split((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - config.words + 1, bool(tokens)))
        shingle_sets.append({tuple(tokens[i : i + config.words]) for i in starts})
    groups = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= config.percent * len(shingle_sets[a] | shingle_sets[b]):
            groups = [groups[a] if group == groups[b] else group for group in groups]
    min_id_by_group = {}
    for (doc_id, _), group in zip(rows, groups):
        if doc_id is not None:
            min_id_by_group[group] = min(doc_id, min_id_by_group.get(group, doc_id))
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min_id_by_group.get(group),
            doc_id == min_id_by_group.get(group),
        )
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Build an edit chain, a cluster near the threshold, and distinct texts sharing a long passage."""
    rng = random.Random(3)

    def apply_random_edits(tokens: list[str], num_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(tokens)), num_edits))
        return [
            random_text(rng, 1) + "x" if i in positions else word
            for i, word in enumerate(tokens)
        ]

    chain = itertools.accumulate(
        range(40),
        lambda previous, _: apply_random_edits(previous, 2),
        initial=words(rng, 90),
    )
    base_tokens = words(rng, 120)
    shared_passage = words(rng, 80)
    texts = [
        *chain,
        *(apply_random_edits(base_tokens, rng.randrange(6)) for _ in range(150)),
    ]
    texts += [shared_passage + words(rng, rng.randrange(4, 30)) for _ in range(100)]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("block_shingles", [near_duplicates.SHINGLES_PER_BLOCK, 5_000])
def test_chained_and_borderline_groups_match_brute_force(
    spark, monkeypatch, block_shingles
):
    if block_shingles < near_duplicates.SHINGLES_PER_BLOCK:
        monkeypatch.setattr(near_duplicates, "BROADCAST_KEYS", 0)
    rows = make_near_duplicate_rows()
    config = SimilarityConfig(3, 85)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), config, block_shingles
    )
    assert collect_sorted_rows(groups_df) == brute_force_groups(rows, config)


def test_pages_sharing_only_a_template_are_not_paired(spark, monkeypatch):
    rng = random.Random(5)
    original_confirm = near_duplicates._confirm
    tile_row_counts = []
    template = random_text(rng, 400)
    rows = [(i, f"{template} {random_text(rng, 80)}") for i in range(1_500)]
    rows += [(2_000 + i, f"{text} again") for i, text in rows[:200]]
    # This page reuses text from other pages, so it has almost no unique shingles but matches none.
    rows += [
        (
            1_999,
            " ".join([template, *(w for _, t in rows[-8:] for w in split(t)[-10:])]),
        )
    ]

    def confirm_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_confirm(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == sorted(
        (i, i % 2_000) for i, _ in rows
    )
    assert sum(tile_row_counts) <= 5 * len(rows)


def test_sample_data_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").to_view("documents")
    expected = connection.sql(definitions.NEAR_DUPLICATE_COMPONENTS).to_arrow_table()
    assert_same_rows(jobs.near_duplicate_components(spark, folder).toArrow(), expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    tokens = [f"w{i}" for i in range(22)]
    rows = [
        *make_edge_case_rows(),
        (20, "Two  WORDS"),
        (21, "two words\n"),
        (22, "É"),
        (23, "é"),
    ]
    rows += [
        (30, " ".join(tokens)),
        (31, " ".join(tokens[:19])),
        (32, " ".join(tokens[4:])),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(make_documents_df(spark, rows)),
            SimilarityConfig(3, 85),
        )
    )
    assert actual == brute_force_groups(rows, SimilarityConfig(3, 85))
    assert {(21, 1, 20, False), (23, 1, 23, True)} < set(actual)
    assert {(31, 17, 30, False), (32, 16, 32, True)} < set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (50, rows[4][1] + " and more")])
    )
    expected_df = with_conflicting_columns(
        make_documents_df(spark, list(set(rows) - {(None, rows[7][1])}))
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == collect_sorted_rows(
        expected_df
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("size", [20, 200])
def test_signatures_are_unbiased_with_lower_variance_than_minhash(size):
    unions = (
        np.random.default_rng(size).integers(0, 2**63, (2_000, size)).astype(np.uint64)
    )
    full_signatures = compute_signatures(list(unions))
    subset_signatures = compute_signatures(list(unions[:, : size * 85 // 100]))
    estimates = (full_signatures == subset_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.85, abs=0.002)
    assert estimates.var() < 0.7 * 0.85 * 0.15 / SIGNATURE_SIZE
    rows_per_band = choose_rows_per_band(0.85)
    band_matches = compute_band_keys(
        full_signatures, rows_per_band
    ) == compute_band_keys(subset_signatures, rows_per_band)
    assert band_matches.any(axis=1).all() and band_matches.mean() == pytest.approx(
        0.85**rows_per_band, abs=0.02
    )


def test_early_termination_matches_minimum_over_all_elements():
    elements = np.random.default_rng(0).integers(0, 2**63, 300).astype(np.uint64)
    assert (
        compute_signatures([elements])[0]
        == compute_signatures(list(elements[:, None])).min(axis=0)
    ).all()

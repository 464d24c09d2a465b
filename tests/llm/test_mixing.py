"""Test that source targets follow the weights and that sampling meets them without bias."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_rows,
    sort_rows,
    split,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import cube, jobs
from wardlens.llm.mixing import mix_sources, explode_copies, word_count


def make_word_counts_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, source string, words long")


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(60)
    sizes = rng.integers(0, 500, 60)
    trials = np.array(
        [cube.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1_000)]
    )
    assert trials.sum(axis=1) == pytest.approx(inclusion_probs.sum())
    assert trials @ sizes == pytest.approx(inclusion_probs @ sizes)
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= cube.LANDING_UNITS
    assert trials.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.06)


def test_landing_phase_selects_balanced_sample():
    sample = cube.run_landing_phase(
        np.full(4, 0.5), np.array([1, 10, 91, 100]), np.random.default_rng(0)
    )
    assert sample.tolist() in ([1, 0, 0, 1], [0, 1, 1, 0])


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Of the 1,500-word budget, Z is capped at 20, then b's share of 493 at 400, leaving 1,080.
    docs = make_word_counts_df(
        spark, [(1, "a", 290), (2, "Z", 10), (3, None, 500), (4, "b", 200)]
    )
    mixed_df = mix_sources(docs, F.col("words"), (3, 1, 2), budget=1.5, max_repeats=2)
    assert collect_sorted_rows(mixed_df, "source", "target") == [
        (None, 810),
        ("Z", 20),
        ("a", 270),
        ("b", 400),
    ]
    named_weights_df = mix_sources(docs, F.col("words"), {"a": 1, None: 3}, budget=0.4)
    assert collect_sorted_rows(named_weights_df, "source", "target") == [
        (None, 300),
        ("Z", 0),
        ("a", 100),
        ("b", 0),
    ]


def test_hierarchical_sampling_balances_skewed_source_and_is_deterministic(spark):
    rng = random.Random(1)
    rows = [
        (i, rng.choice("aabc"), int(rng.lognormvariate(5, 1))) for i in range(3_000)
    ]

    def mix(docs):
        return mix_sources(docs, F.col("words"), (3, 1, 2), 1.2, 2, cell_units=100)

    mixed_pdf = mix(make_word_counts_df(spark, rows)).toPandas()
    for _, group in mixed_pdf.groupby("source"):
        rate = group.target.iloc[0] / group.words.sum()
        assert set(group.copies) == {int(rate), int(rate) + 1}
        assert group.copies @ group.words == pytest.approx(
            group.target.iloc[0], rel=0.002
        )
        assert abs(group.copies.sum() - rate * len(group)) <= 1
    rerun_df = mix(make_word_counts_df(spark, rows[::-1]).repartition(5))
    assert collect_sorted_rows(rerun_df, "doc_id", "copies") == sorted(
        zip(mixed_pdf.doc_id, mixed_pdf.copies)
    )


def test_job_meets_all_source_targets_on_sample_data(spark):
    mixed_pdf = jobs.source_mix(spark, get_sample_folder("sf0.01")).toPandas()
    source_totals = mixed_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mixed_pdf["size"].sum())
    assert source_totals.taken.to_numpy() == pytest.approx(
        source_totals.target.to_numpy(), rel=0.005
    )
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(*row, None if split(row[1]) else "blank") for row in make_edge_case_rows()]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )
    mixed_df = mix_sources(docs, word_count(), [1], budget=5, max_repeats=2)
    assert collect_sorted_rows(
        mixed_df, "doc_id", "size", "copies", "row"
    ) == sort_rows(
        (doc_id, len(split(text)), 0 if source else 2, "mine")
        for doc_id, text, source in rows
    )
    sampled_rows = collect_sorted_rows(
        explode_copies(mixed_df), "doc_id", "text", "source"
    )
    assert sampled_rows == sort_rows([row for row in rows if not row[2]] * 2)
    assert mix_sources(docs.limit(0), word_count(), [1]).count() == 0


def test_duplicate_rows_are_sampled_individually(spark):
    mixed_df = mix_sources(
        make_word_counts_df(spark, [(1, "a", 10)] * 100),
        F.col("words"),
        [1],
        budget=0.3,
    )
    assert collect_sorted_rows(mixed_df, "copies") == [(0,)] * 70 + [(1,)] * 30


def test_targets_match_exact_iterative_redistribution(spark):
    rng = random.Random(2)
    sizes = {f"s{i:02d}": int(rng.lognormvariate(7, 1)) for i in range(40)}
    weights, targets = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sizes)}, {}
    while weights:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(targets.values())
        shares = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        targets |= {
            name: 2 * sizes[name] for name in shares if shares[name] > 2 * sizes[name]
        } or shares
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    docs = make_word_counts_df(
        spark, [(i, *source) for i, source in enumerate(sizes.items())]
    )
    actual = collect_sorted_rows(
        jobs.mix_documents(docs, F.col("words")), "source", "target"
    )
    assert dict(actual) == pytest.approx(
        {name: float(target) for name, target in targets.items()}, rel=1e-12
    )

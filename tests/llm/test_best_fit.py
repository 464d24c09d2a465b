"""Test packing plans against exhaustive search and packed output against a reference tokenizer."""

import functools
import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    reference_token_ids,
    with_conflicting_columns,
)
from tests.support import get_sample_folder
from wardlens.llm import best_fit, configurations, jobs
from wardlens.llm.packing import assemble_sequences
from wardlens.llm.tokenization import resolve_tokenizer_path


def enumerate_configurations(histogram: tuple[int, ...]) -> list[tuple[int, ...]]:
    window = len(histogram) - 1
    candidates = itertools.product(*(range(count + 1) for count in histogram))
    return [
        config
        for config in candidates
        if 0 < np.dot(config, range(window + 1)) <= window
    ]


@functools.cache
def fewest_windows(histogram: tuple[int, ...]) -> int:
    if not any(histogram):
        return 0
    max_length = np.flatnonzero(histogram)[-1]
    residuals = (
        np.subtract(histogram, config).tolist()
        for config in enumerate_configurations(histogram)
        if config[max_length]
    )
    return 1 + min(fewest_windows(tuple(residual)) for residual in residuals)


def count_planned_windows(histogram: np.ndarray) -> int:
    plan = configurations.plan_configurations(histogram)
    packed_counts = np.zeros_like(histogram)
    for configuration, repeats in plan.items():
        assert repeats > 0 and 0 < configurations.count_configuration_tokens(
            configuration
        ) < len(histogram)
        for length, count in configuration:
            packed_counts[length] += count * repeats
    assert packed_counts.tolist() == histogram.tolist()
    return sum(plan.values())


def assert_contiguous_packing(pieces: list, window: int) -> int:
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= window
    )
    return len(end_offsets)


@pytest.mark.parametrize("tolerance", [0, 0.2])
def test_pricing_matches_exhaustive_search(monkeypatch, tolerance):
    monkeypatch.setattr(configurations, "LENGTHS_AT_ONCE", 1)
    rng = np.random.default_rng(0)
    for _ in range(300):
        lengths = np.arange(rng.integers(2, 25))
        histogram = np.bincount(
            rng.integers(1, len(lengths), 9), minlength=len(lengths)
        )
        limits = np.minimum(histogram, lengths[-1] // lengths.clip(1))
        prices = lengths * rng.uniform(rng.random(), 1, len(lengths))
        max_price = max(
            prices @ config for config in enumerate_configurations(tuple(limits))
        )
        selected, upper_bound = configurations.find_max_price_configuration(
            prices, limits, tolerance
        )
        assert all(count <= limits[length] for length, count in selected)
        assert (
            configurations.count_configuration_tokens(selected) <= lengths[-1]
            and upper_bound >= max_price - 1e-9
        )
        assert (
            sum(prices[n] * count for n, count in selected)
            >= (1 - tolerance) * max_price - 1e-9
        )


def test_small_plans_are_usually_optimal_and_within_one_window():
    rng = np.random.default_rng(1)
    gap_counts = Counter()
    for _ in range(150):
        histogram = np.bincount(rng.integers(2, 14, 9), minlength=21)
        optimum = fewest_windows(tuple(histogram.tolist()))
        assert configurations.solve_relaxation(histogram).lower_bound <= optimum + 1e-9
        gap_counts[count_planned_windows(histogram) - optimum] += 1
    assert set(gap_counts) <= {0, 1} and gap_counts[0] >= 140


@pytest.mark.parametrize("scale", [1, 10**10])
def test_lp_plan_uses_nine_windows_where_best_fit_decreasing_needs_eleven(scale):
    histogram = np.zeros(4097, np.int64)
    histogram[[2058, 1044, 1034, 1004]] = np.array([6, 6, 6, 12]) * scale
    assert count_planned_windows(histogram) <= 9.01 * scale


def test_relaxation_covers_histogram_and_plan_is_near_lower_bound():
    histogram = np.bincount(
        np.random.default_rng(2).integers(26, 47, 100_000), minlength=101
    )
    solution, lower_bound = configurations.solve_relaxation(histogram)
    covered = np.zeros(101)
    for configuration, amount in solution.items():
        for length, count in configuration:
            covered[length] += count * amount
    assert covered == pytest.approx(histogram)
    assert (
        lower_bound <= sum(solution.values())
        and count_planned_windows(histogram) <= 1.02 * lower_bound
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows, window = make_edge_case_rows(), 64
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = best_fit.pack_best_fit(
        docs, resolve_tokenizer_path(jobs.TOKENIZER_FILE), 1, window
    )
    pieces = packed_df.collect()
    assert_contiguous_packing(pieces, window)
    sequences = assemble_sequences(packed_df, window=window).collect()
    ids_by_sequence = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert sort_rows(
        (
            p.doc_id,
            p.piece,
            p.start,
            ids_by_sequence[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in pieces
    ) == sort_rows(
        (doc_id, start // window, start, token_ids[start : start + window])
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids([text for _, text in rows], 1)
        )
        for start in range(0, len(token_ids), window)
    )


def test_skewed_lengths_and_duplicate_rows_get_distinct_slots(spark):
    rng = random.Random(3)
    lengths = [(7,)] * 3_000 + [(rng.randint(1, 40),) for _ in range(6_000)]
    input_df = with_conflicting_columns(
        spark.createDataFrame(lengths, "n long")
    ).withColumn("length", F.col("n"))
    packed_df = best_fit.place_pieces_best_fit(input_df, 40)
    assert set(packed_df.columns) == {*input_df.columns, "sequence_id"}
    pieces = packed_df.select("length", "sequence_id", "offset").collect()
    assert len(pieces) == 9_000
    # These weights sum to at most 5 per window, so total / 5 is a lower bound for any packing.
    total_weight = sum(n / 8 if 6 * n % 40 == 0 else 6 * n // 40 for (n,) in lengths)
    assert (
        total_weight / 5
        <= assert_contiguous_packing(pieces, 40)
        <= 1.005 * total_weight / 5
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert best_fit.place_pieces_best_fit(
        spark.createDataFrame([], "length long")
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        best_fit.place_pieces_best_fit(
            spark.createDataFrame([(0,), (9,), (None,), (8,)], "length long"), 8
        )


def test_job_uses_near_minimum_number_of_sequences(spark):
    sf_dir = get_sample_folder("sf0.01")
    docs = jobs.read_table(spark, sf_dir, "documents").collect()
    pieces = jobs.best_fit_pieces(spark, sf_dir).collect()
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(
        (
            doc.doc_id,
            start // 4096,
            start,
            len(chunk),
            zlib.crc32(np.array(chunk, "<u4")),
        )
        for doc, token_ids in zip(
            docs, reference_token_ids([doc.text for doc in docs], 1)
        )
        for start in range(0, len(token_ids), 4096)
        for chunk in [token_ids[start : start + 4096]]
    )
    assert (
        assert_contiguous_packing(pieces, 4096)
        <= -(-sum(piece.length for piece in pieces) // 4096) + 1
    )

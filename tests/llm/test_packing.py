"""Tests that sequence packing places every token exactly once, with little padding."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.llm.test_best_fit import fewest_windows
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs
from wardlens.llm.pack_plan import (
    PackingPattern,
    enumerate_combinations,
    plan_packing,
    solve_repeat_counts,
)
from wardlens.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from wardlens.llm.tokenization import resolve_tokenizer_path


def unpack(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_enumerates_combinations_that_fill_a_window():
    expected = [[2, 2, 1], [3, 1, 1], [3, 2, 0], [4, 1, 0], [5, 0, 0]]
    assert sorted(enumerate_combinations(5).tolist()) == expected


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_satisfy_optimality_conditions(seed):
    combinations = enumerate_combinations(40)
    demand = np.append(0, np.random.default_rng(seed).integers(0, 1_000, 40))
    matrix = np.array([np.bincount(row, minlength=41)[1:] for row in combinations]).T
    repeats = solve_repeat_counts(combinations, demand)
    gradient = matrix.T @ (matrix @ repeats - demand[1:])
    assert repeats.min() >= 0 and gradient.min() > -1e-3
    assert np.abs(gradient[repeats > 0]).max() < 1e-3


def test_least_squares_finds_packing_missed_by_longest_first():
    histogram = np.bincount([7] * 200 + [5] * 200 + [4] * 200, minlength=17)
    assert plan_packing(histogram) == [PackingPattern((7, 5, 4), 200)]


@pytest.mark.parametrize(
    ("window", "scale"), [(1, 1), (100, 1), (1_001, 1), (4_096, 10**7)]
)
def test_plan_uses_each_piece_once_and_has_bounded_size(window, scale):
    lengths = np.random.default_rng(window).lognormal(np.log(window / 6), 1, 20_000)
    histogram = (
        np.bincount(lengths.astype(int) % window + 1, minlength=window + 1) * scale
    )
    plan = plan_packing(histogram)
    planned_counts = Counter()
    for pattern in plan:
        assert sum(pattern.lengths) <= window and pattern.repeats > 0
        for length in pattern.lengths:
            planned_counts[length] += pattern.repeats
    assert [
        planned_counts[length] for length in range(window + 1)
    ] == histogram.tolist()
    assert histogram @ np.arange(window + 1) >= 0.995 * window * sum(
        p.repeats for p in plan
    )
    assert len(plan) <= 2 * window


def test_edge_case_documents_round_trip_through_sequences(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + [
        (100 + i, random_text(rng, rng.randrange(60))) for i in range(200)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    placed_df = place_pieces(
        split_into_pieces(docs_df, resolve_tokenizer_path(jobs.TOKENIZER_FILE), 2, 128),
        128,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placed_df, 9, 128).collect()
    }

    tokens = {sequence_id: unpack(row.ids) for sequence_id, row in sequences.items()}
    actual = [
        (
            p.doc_id,
            p.start,
            p.doc_tokens,
            tokens[p.sequence_id][p.offset : p.offset + p.length],
        )
        for p in placed_df.collect()
    ]
    expected_ids = reference_token_ids([text for _, text in rows], 2)
    assert sort_rows(actual) == sort_rows(
        (doc_id, start, len(ids), ids[start : start + 128])
        for (doc_id, _), ids in zip(rows, expected_ids)
        for start in range(0, len(ids), 128)
    )
    assert sum(row.n_tokens for row in sequences.values()) == sum(
        map(len, expected_ids)
    )
    assert sorted(sequences) == list(range(len(sequences)))


@pytest.mark.parametrize(("text", "expected"), [("a a a", 4), ("a a", 16), (None, 1)])
def test_sequence_is_padded_unless_length_is_a_power_of_two(spark, text, expected):
    pieces_df = split_into_pieces(
        make_documents_df(spark, [(1, text)]),
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        2,
        16,
    )
    ids = unpack(assemble_sequences(place_pieces(pieces_df, 16), 9, 16).first().ids)
    assert ids == (reference_token_ids([text], 2)[0] + [9] * 16)[:expected]


def test_sample_data_is_packed_contiguously_with_little_padding(spark):
    sequence_lengths = defaultdict(int)
    pieces_df = jobs.packed_pieces(spark, get_sample_folder("sf0.01"))
    for sequence_id, offset, length in collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        max(sequence_lengths.values()) <= 4096
        and np.mean(list(sequence_lengths.values())) >= 0.99 * 4096
    )


def test_handles_empty_input_conflicting_columns_and_oversized_pieces(spark):
    assert jobs.pack_documents(make_documents_df(spark, [])).count() == 0
    schema = "doc_id long, start long, length long, offset string, before string"
    pieces_df = spark.createDataFrame([(1, 0, 5, "old", "mine")], schema)
    assert collect_sorted_rows(
        place_pieces(pieces_df, 8), "before", "sequence_id", "offset"
    ) == [("mine", 0, 0)]
    with pytest.raises(ValueError, match="length from 1 to 4"):
        place_pieces(pieces_df, 4)


def test_small_plans_are_within_one_window_of_optimal():
    rng = np.random.default_rng(5)
    excess_counts = Counter()
    for _ in range(100):
        histogram = np.bincount(rng.integers(2, 14, 9), minlength=21)
        num_windows = sum(pattern.repeats for pattern in plan_packing(histogram))
        excess_counts[num_windows - fewest_windows(tuple(histogram.tolist()))] += 1
    assert set(excess_counts) <= {0, 1} and excess_counts[0] >= 90

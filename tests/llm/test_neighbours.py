"""Tests for Hilbert curve keys and nearest-neighbour search, checked against brute force."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs
from wardlens.llm.hilbert import hilbert_keys
from wardlens.llm.neighbours import (
    build_index,
    calibrate_search_radius,
    find_nearest_neighbours,
    search_index,
)


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query_id, _, neighbour_id, score in results:
        assert score == pytest.approx(
            unit_vectors[query_id] @ unit_vectors[neighbour_id], abs=1e-12
        )
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, len(vectors), 50)
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    assert len(results) == len(ground_truth)
    return len(
        ground_truth
        & {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in results}
    ) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_data(spark):
    folder = get_sample_folder("sf0.1")
    rows = collect_sorted_rows(
        jobs.read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    results = collect_sorted_rows(jobs.embedding_neighbours(spark, folder))
    assert compute_recall(results, np.array([vector for _, vector in rows])) >= 0.9


def test_clustered_vectors_need_only_a_small_search_radius(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 32))[rng.integers(400, size=12_000)]
    vectors += 0.15 * rng.normal(size=vectors.shape)
    index = build_index(make_embeddings_df(spark, enumerate(vectors.tolist())))
    is_query = F.col("vec_id") % 50 == 0
    search_radius = calibrate_search_radius(index, ~is_query, 5, probes=60)
    assert search_radius <= len(vectors) / 100
    assert (
        compute_recall(
            collect_sorted_rows(
                search_index(index, is_query, 5, search_radius, segment_rows=500)
            ),
            vectors,
        )
        >= 0.9
    )


def test_ties_are_broken_by_smallest_id_across_segments(spark):
    index = build_index(
        make_embeddings_df(spark, ((i, [0.1, 0.7, 0.3]) for i in range(60))), curves=2
    )
    neighbours_df = search_index(
        index, F.col("vec_id") < 30, 2, reach=60, segment_rows=16
    )
    expected = [(i, j) for i in range(30) for j in [k for k in range(3) if k != i][:2]]
    assert collect_sorted_rows(neighbours_df, "query_id", "vec_id") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [3.0, 4.0]),
        (0, [3.0, 4.0]),
        (1, [-3.0, -4.0]),
        (2, [2.0]),
        (None, [3.0, 4.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + list(enumerate(invalid_vectors, 10)))
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, ~F.col("vec_id").isin(1, 2), 5
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, pytest.approx(0.6)),
        (0, 2, 1, pytest.approx(-1)),
    ]
    for input_rows in ([], rows[:1]):
        assert (
            find_nearest_neighbours(
                make_embeddings_df(spark, input_rows), F.lit(True), 5
            ).count()
            == 0
        )

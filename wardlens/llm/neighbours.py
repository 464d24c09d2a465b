"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

All vectors are ranked along each curve by a range-partitioned sort. A query's candidates are the
rows within a search radius (``reach``) of its own rank; they are scored on the original vectors,
and the results are merged across curves. See Liao, Lopez and Leutenegger, "High Dimensional
Similarity Search with Space Filling Curves" (2001).

The required radius depends on the data, so it is calibrated on a sample. Clustered embeddings need
only a small fraction of the rows. Unstructured vectors need most of them, in which case the search
costs as much as brute force but still achieves the requested recall.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.arrays import matrix_to_list_array, find_run_starts
from wardlens.llm.hilbert import fit_curves
from wardlens.llm.workers import Batches, map_batches
from wardlens.operators.relational import get_top_row_per_key, spread
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize

# A segment has at least SEGMENT_ROWS rows, unless they would hold more than SEGMENT_VALUES values.
SEGMENT_ROWS = 4_096
SEGMENT_VALUES = 1 << 21
QUERY_BLOCK_SIZE = 128
MIN_SEARCH_RADIUS = 64

_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CurveIndex:
    """The valid ``vectors``, and ``entries`` with each id's rank (``place``) on every ``curve``."""

    vectors: DataFrame
    entries: DataFrame
    size: int
    dimensions: int


def build_index(
    embeddings: DataFrame, curves: int = 8, sample_size: int = 4_096, seed: int = 0
) -> CurveIndex:
    """Index ``vec_id`` and ``embedding`` rows, fitting the curves on ``sample_size`` of them.

    Rows with a null id are dropped, as are vectors that are null, all zero or have a null or
    non-finite component. Duplicate ids keep their greatest vector. Vectors are zero-padded to the
    longest length, so a single oversized vector raises the cost of all of them. Other columns are
    ignored, and an empty table produces an empty index.
    """
    valid_embeddings = embeddings.select(
        F.col("vec_id").cast("long"), "embedding"
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    vectors = materialize(
        get_top_row_per_key(valid_embeddings, ["vec_id"], ["embedding"])
    )
    size, max_length = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dimensions = max_length or 1
    sample = (
        vectors.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()["embedding"]
    )
    fitted_curves = (
        fit_curves(_normalise_rows(_to_padded_matrix(sample, dimensions)), curves, seed)
        if size
        else []
    )

    def compute_curve_keys(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = _normalise_rows(
                _to_padded_matrix(batch["embedding"], dimensions)
            )
            keys = np.column_stack(
                [curve.keys(unit_vectors) for curve in fitted_curves]
            )
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "keys": matrix_to_list_array(keys)}
            )

    keyed = materialize(
        map_batches(vectors, compute_curve_keys, "vec_id long, keys array<long>")
    )
    curve_keys = keyed.selectExpr("vec_id", "posexplode(keys) AS (curve, key)")
    ranked = running_total(curve_keys, ["curve"], ["key", "vec_id"], F.lit(1))
    entries = ranked.selectExpr("curve", "before AS place", "vec_id")
    return CurveIndex(vectors, materialize(entries), size, dimensions)


def calibrate_search_radius(
    index: CurveIndex, is_query: Column, k: int, recall: float = 0.97, probes: int = 256
) -> int:
    """Return the smallest search radius that achieves ``recall`` on ``probes`` sampled queries.

    The ground truth comes from a brute-force comparison with all rows, one batch at a time.
    """
    sample = (
        index.vectors.filter(is_query)
        .orderBy(F.xxhash64("vec_id"))
        .limit(probes)
        .toArrow()
    )
    dimensions = index.dimensions

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _find_top_k_matches(sample, batch, dimensions, k).to_batches()

    ground_truth = _select_top_k(
        map_batches(index.vectors, search_brute_force, _MATCH_SCHEMA), k
    )
    pair_endpoints = ground_truth.selectExpr(
        "query_id", "rank", "explode(array(query_id, vec_id)) AS vec_id"
    )
    distances = (
        index.entries.join(F.broadcast(pair_endpoints), "vec_id")
        .groupBy("query_id", "rank", "curve")
        .agg((F.max("place") - F.min("place")).alias("apart"))
        .groupBy("query_id", "rank")
        .agg(F.min("apart").alias("apart"))
    )
    return max(
        int(distances.agg(F.percentile("apart", recall)).first()[0] or 0) + 1,
        MIN_SEARCH_RADIUS,
    )


def search_index(
    index: CurveIndex,
    is_query: Column,
    k: int,
    reach: int,
    segment_rows: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Queries are the indexed rows that satisfy ``is_query``; a row is not its own neighbour. Ties go
    to the smaller id. A task buffers one segment of a curve and streams the queries whose windows
    overlap it. Each row is therefore shuffled once per curve, and each query once per overlapping
    segment. By default, segments grow with the search radius ``reach``, up to a memory limit.
    """
    dimensions = index.dimensions
    last_position = index.size - 1
    max_segment_rows = SEGMENT_VALUES // max(dimensions, QUERY_BLOCK_SIZE // 2) + 1
    segment_rows = segment_rows or min(max(reach, SEGMENT_ROWS), max_segment_rows)
    candidates = index.entries.join(index.vectors, "vec_id").selectExpr(
        "*", f"place DIV {segment_rows} AS segment", "false AS is_visit"
    )
    queries = index.entries.join(index.vectors.filter(is_query), "vec_id").selectExpr(
        "*",
        f"explode(sequence(greatest(place - {reach}, 0) DIV {segment_rows},"
        f" least(place + {reach}, {last_position}) DIV {segment_rows})) AS segment",
        "true AS is_visit",
    )
    sort_cols = ("curve", "segment", "is_visit")

    def split_into_runs(batches: Batches) -> Batches:
        for batch in batches:
            bounds = [
                *find_run_starts(*(np.asarray(batch[name]) for name in sort_cols)),
                batch.num_rows,
            ]
            yield from (batch[start:end] for start, end in itertools.pairwise(bounds))

    def rerank(batches: Batches) -> Batches:
        for _, segment_runs in itertools.groupby(
            split_into_runs(batches), lambda run: [run[c][0] for c in sort_cols[:2]]
        ):
            candidate_batches = []
            for run in segment_runs:
                if run["is_visit"][0].as_py():
                    segment = pa.Table.from_batches(candidate_batches)
                    yield from _find_top_k_matches(
                        run, segment, dimensions, k, reach
                    ).to_batches()
                else:
                    candidate_batches.append(run)

    partitioned = spread(
        candidates.unionByName(queries), *sort_cols[:2]
    ).sortWithinPartitions(*sort_cols)
    matches = map_batches(partitioned, rerank, _MATCH_SCHEMA)
    return _select_top_k(
        matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
    )


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, k: int, recall: float = 0.97
) -> DataFrame:
    """Build the index, calibrate the search radius for ``recall``, and run :func:`search_index`."""
    index = build_index(embeddings)
    return search_index(
        index, is_query, k, max(calibrate_search_radius(index, is_query, k, recall), k)
    )


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(nearest_first).alias("rank")
    return matches.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_padded_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert embeddings to a zero-padded matrix of doubles with one row per vector."""
    list_array = pa.chunked_array(embeddings).combine_chunks()
    matrix = np.zeros((len(list_array), dimensions))
    matrix[np.arange(dimensions) < np.asarray(list_array.value_lengths())[:, None]] = (
        list_array.flatten()
    )
    return matrix


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_top_k_matches(
    queries: pa.Table | pa.RecordBatch,
    candidates: pa.Table | pa.RecordBatch,
    dimensions: int,
    k: int,
    reach: int | None = None,
) -> pa.Table:
    """Return each query's ``k`` nearest candidates, within ``reach`` curve positions if given."""
    query_ids = np.asarray(queries["vec_id"])
    candidate_ids = np.asarray(candidates["vec_id"])
    query_matrix, candidate_matrix = (
        _normalise_rows(_to_padded_matrix(table["embedding"], dimensions))
        for table in (queries, candidates)
    )
    matches = [(query_ids[:0], candidate_ids[:0], np.zeros(0))]
    for start in range(
        0, len(query_matrix) if len(candidate_matrix) else 0, QUERY_BLOCK_SIZE
    ):
        block = slice(start, start + QUERY_BLOCK_SIZE)
        is_eligible = query_ids[block, None] != candidate_ids
        if reach is not None:
            query_positions = np.asarray(queries["place"])[block, None]
            is_eligible &= (
                np.abs(query_positions - np.asarray(candidates["place"])) <= reach
            )
        approx_scores = np.where(
            is_eligible, query_matrix[block] @ candidate_matrix.T, -2
        )
        kth = max(len(candidate_matrix) - k, 0)
        cutoff = np.partition(approx_scores, kth, axis=1)[:, kth, None]
        # A matrix product may round equal vectors differently, so rescore the top k and near ties.
        for query_idx, shortlist in enumerate(
            is_eligible & (approx_scores >= cutoff - 1e-12), start
        ):
            scores = (candidate_matrix[shortlist] * query_matrix[query_idx]).sum(axis=1)
            ids = candidate_ids[shortlist]
            top_k = np.lexsort((ids, -scores))[:k]
            matches.append(
                (np.full(len(top_k), query_ids[query_idx]), ids[top_k], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )

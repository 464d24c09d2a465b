"""Spatial joins and graph searches match brute-force results."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wardlens.functions.sphere import EARTH_RADIUS_KM
from wardlens.operators.containment import find_enclosing_rings
from wardlens.operators.graphs import connected_components, hops_to_nearest_source
from wardlens.operators.nearest import k_nearest, nearest
from wardlens.operators.proximity import (
    cluster_by_distance,
    join_within_distance,
    sum_within_distance,
    with_point,
)

CITY = (-30.0, -51.0)
DATE_LINE = (0.0, 180.0)
POLE = (90.0, 0.0)


def random_points(
    rng: random.Random, count: int, centre: tuple, spread_degrees: float
) -> list[tuple]:
    def sample_point() -> tuple:
        lat = min(
            max(centre[0] + rng.uniform(-spread_degrees, spread_degrees), -89.99999),
            89.99999,
        )
        lon = centre[1] + rng.uniform(-1, 1) * (
            180 if centre == POLE else spread_degrees
        )
        return round(lat, 7), round((lon + 180) % 360 - 180, 7)

    return [sample_point() for _ in range(count)]


def points(spark, coords: list[tuple], id_column: str):
    rows = [
        (i, Decimal(str(lat)), Decimal(str(lon))) for i, (lat, lon) in enumerate(coords)
    ]
    schema = f"{id_column} long, latitude decimal(18,14), longitude decimal(18,14)"
    return with_point(spark.createDataFrame(rows, schema)).select(id_column, "point")


def distance_matrix_km(origins: list[tuple], targets: list[tuple]) -> np.ndarray:
    a = np.radians(origins)[:, None]
    b = np.radians(targets)[None]
    hav_deltas = np.sin((a - b) / 2) ** 2
    haversine = (
        hav_deltas[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * hav_deltas[..., 1]
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine))


def to_cluster_sets(assignments: list[tuple]) -> set[frozenset]:
    clusters = {}
    for member, label in assignments:
        clusters.setdefault(label, set()).add(member)
    return set(map(frozenset, clusters.values()))


def test_nearest_is_exact_in_dense_and_sparse_areas(spark):
    rng = random.Random(1)
    areas = [(CITY, 0.001), (CITY, 1), (DATE_LINE, 0.5), (POLE, 0.5)]
    targets = [
        point
        for centre, spread in areas
        for point in random_points(rng, 400, centre, spread)
    ]
    origins = [
        point
        for centre, spread in areas
        for point in random_points(rng, 40, centre, 2 * spread)
    ]
    origins += random_points(rng, 100, (0, 0), 89)
    actual = collect_sorted_rows(
        nearest(points(spark, origins, "id"), points(spark, targets, "target"))
    )
    distances = distance_matrix_km(origins, targets)
    assert [row[:2] for row in actual] == list(enumerate(distances.argmin(axis=1)))
    assert [row[2] for row in actual] == pytest.approx(distances.min(axis=1), abs=1e-8)


@pytest.mark.parametrize("count", [3, 40])
def test_k_nearest_is_exact_with_a_third_of_targets_colocated(spark, count):
    rng = random.Random(count)
    areas = [(CITY, 0.001), (CITY, 1), (DATE_LINE, 0.5), (POLE, 0.5)]
    targets = [
        point
        for centre, spread in areas
        for point in random_points(rng, 300, centre, spread)
    ]
    targets = rng.sample(targets + [CITY] * 600, 1_800)
    origins = [
        point
        for centre, spread in areas
        for point in random_points(rng, 20, centre, 2 * spread)
    ]
    origins += [CITY, *random_points(rng, 40, (0, 0), 89)]
    result_df = k_nearest(
        points(spark, origins, "id"), points(spark, targets, "target"), count
    )
    assert collect_sorted_rows(result_df) == [
        (i, rank, target, pytest.approx(distances[target], abs=1e-8))
        for i, distances in enumerate(distance_matrix_km(origins, targets))
        for rank, target in enumerate(distances.argsort(kind="stable")[:count], 1)
    ]


def test_nearest_returns_a_match_per_group_regardless_of_group_size(spark):
    rng = random.Random(2)
    origins = random_points(rng, 30, CITY, 1)
    targets = random_points(rng, 1 + 32 + 33 + 1025, CITY, 1)
    bounds = [0, 1, 33, 66, len(targets)]
    kind = sum((F.col("target") >= bound).cast("int") for bound in bounds[1:])
    result_df = nearest(
        points(spark, origins, "id").withColumn(
            "city", F.expr("if(id = 0, 'empty', 'full')")
        ),
        points(spark, targets, "target").withColumns(
            {"city": F.lit("full"), "kind": kind}
        ),
        within=["city"],
        each=["kind"],
    )
    distances = distance_matrix_km(origins, targets)
    assert collect_sorted_rows(result_df, "id", "kind", "target") == [
        (i, k, bounds[k] + distances[i, bounds[k] : bounds[k + 1]].argmin())
        for i in range(1, len(origins))
        for k in range(4)
    ]


def test_nearest_breaks_ties_by_smallest_target(spark):
    targets = [(-30.1, -51.3), (-30.1, -51.1), (7, -179.9), (7, 179.7), (7, 179.7)]
    origins_df = points(spark, [(-30.1, -51.2), (7, 179.9)], "id")
    for sign, expected in ((1, [0, 2]), (-1, [-1, -4])):
        targets_df = points(spark, targets, "target").withColumn(
            "target", sign * F.col("target")
        )
        assert [
            row[1] for row in collect_sorted_rows(nearest(origins_df, targets_df))
        ] == expected


def test_join_within_distance_returns_each_pair_once(spark):
    rng = random.Random(3)
    origins, targets = (
        [
            point
            for centre in (CITY, DATE_LINE, POLE)
            for point in random_points(rng, 80, centre, 0.06)
        ]
        for _ in range(2)
    )
    pairs_df = join_within_distance(
        points(spark, origins, "a"), points(spark, targets, "b"), 2.0
    )
    expected = np.argwhere(distance_matrix_km(origins, targets) <= 2)
    assert collect_sorted_rows(pairs_df, "a", "b") == list(map(tuple, expected))


def test_sum_within_distance_is_exact_when_boundary_crosses_dense_cluster(spark):
    rng = random.Random(6)
    centres = (CITY, DATE_LINE, POLE)
    origins = [
        point for centre in centres for point in random_points(rng, 60, centre, 0.03)
    ]
    targets = [
        point for centre in centres for point in random_points(rng, 900, centre, 0.01)
    ]
    weighted_df = points(spark, targets, "weight").withColumn(
        "kind", F.expr("nullif(weight % 2, 0)")
    )
    totals_df = sum_within_distance(
        points(spark, origins, "id"), weighted_df, 2.0, ["weight"], ["kind"]
    )
    expected = Counter()
    for origin, weight in np.argwhere(distance_matrix_km(origins, targets) <= 2):
        expected[origin, weight % 2] += weight
    assert collect_sorted_rows(totals_df.fillna(0)) == sorted(
        (*key, total) for key, total in expected.items()
    )


def test_clusters_are_connected_components_of_nearby_points(spark):
    rng = random.Random(4)
    chain = [(round(10 + 0.00089 * i, 7), 20.0) for i in range(120)]
    coords = (
        random_points(rng, 300, CITY, 0.008)
        + random_points(rng, 400, DATE_LINE, 0.0006)
        + chain
    )
    adjacency = distance_matrix_km(coords, coords) <= 0.1
    labels = np.arange(len(coords))
    while (
        labels != (next_labels := np.where(adjacency, labels, len(coords)).min(axis=1))
    ).any():
        labels = next_labels
    clusters_df = cluster_by_distance(points(spark, coords, "id"), 0.1)
    assert to_cluster_sets(
        collect_sorted_rows(clusters_df, "id", "cluster")
    ) == to_cluster_sets(list(enumerate(labels)))


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(f"a{i:04d}", f"a{i + 1:04d}") for i in range(600)]
    star = [("b", f"b{i}") for i in range(600)]
    components = [chain, star, [("c", "d"), ("d", "c")]]
    edges_df = spark.createDataFrame(
        sum(components, [("alone", "alone")]), ["node", "other"]
    )
    expected = [
        frozenset(node for edge in component for node in edge)
        for component in components
    ]
    assert to_cluster_sets(
        collect_sorted_rows(connected_components(edges_df), "node", "component")
    ) == set(expected)


def test_hops_are_unbounded_and_ties_break_by_smallest_source(spark):
    edges = [("city", i, i + 1) for i in range(98)] + [
        ("city", 200, 201),
        ("other", 0, 98),
    ]
    sources = [("city", "x", 98), ("city", "x", 0), ("city", "x", 99)]
    result_df = hops_to_nearest_source(
        spark.createDataFrame(sources, ["graph", "kind", "node"]),
        spark.createDataFrame(edges, ["graph", "node", "other"]),
        ["graph"],
        ["kind"],
    )
    expected = [(i, *min((i, 0), (98 - i, 98))) for i in range(99)] + [(99, 0, 99)]
    assert collect_sorted_rows(result_df, "node", "hops", "source") == expected


def test_only_points_strictly_inside_a_ring_are_enclosed(spark):
    rings = {
        "u": [(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6)],
        "diamond": [(3, -1), (-1, 3), (3, 7), (7, 3)],
        "speck": [(0.999, 0.999), (1.002, 0.999), (0.999, 1.002)],
        "flat": [(0, 1), (3, 1), (6, 1)],
    }
    predicates = {
        "u": lambda x, y: (x in (1, 5) and 0 < y < 6) or (y == 1 and 0 < x < 6),
        "diamond": lambda x, y: abs(x - 3) + abs(y - 3) < 4,
        "speck": lambda x, y: x == y == 1,
    }
    edges = [
        ("map", name, *map(float, a + b))
        for name, ring in rings.items()
        for a, b in zip(ring, ring[1:] + ring[:1])
    ]
    grid = [("map", float(x), float(y)) for x in range(-2, 9) for y in range(-2, 9)]
    result_df = find_enclosing_rings(
        spark.createDataFrame(grid, ["map", "x", "y"]),
        spark.createDataFrame(edges, ["map", "ring", "x1", "y1", "x2", "y2"]),
        ["map"],
        ["ring"],
    )
    expected = [
        (name, x, y)
        for name, is_inside in predicates.items()
        for _, x, y in grid
        if is_inside(x, y)
    ]
    assert collect_sorted_rows(result_df, "ring", "x", "y") == sorted(expected)

"""Tests for parsing, measuring and publishing maps. The malformed documents are synthetic."""

import json

import pytest

from tests.awkward import make_edge_case_tables, make_square_topology
from tests.support import CITY, collect_sorted_rows, get_sample_folder
from wardlens.operators.topology import POLYGON_KEY
from wardlens.plans import boundaries, layers
from wardlens.sources.store import Store


def make_map_documents(*topojson_texts: str) -> list[dict]:
    return [
        {"doc_id": f"{i:02d}", "co_municipio": CITY, "topojson": text}
        for i, text in enumerate(topojson_texts)
    ]


def make_polygon_topojson(arcs: list, rings: list, scale: tuple = (0.5, 0.25)) -> str:
    return json.dumps(
        {
            "objects": {"o": {"geometries": [{"type": "Polygon", "arcs": rings}]}},
            "arcs": arcs,
            "transform": {"scale": scale, "translate": [1, 2]},
        }
    )


def make_square_arc(x: int, y: int, side: int) -> list:
    return [[x, y], [side, 0], [0, side], [-side, 0], [0, -side]]


def test_arcs_are_concatenated_and_reversed_for_negative_indices(spark, source):
    arcs = [[[0, 0], [8, 0], [0, 8]], [[8, 8], [-8, 0], [0, -8]], []]
    source_dir = source(
        maps=make_map_documents(
            make_polygon_topojson(arcs, [[0, 2, 1], [-2, -1], [0, 3], [2, -1]])
        )
    )
    corners = [(1, 2), (5, 2), (5, 4), (1, 4), (1, 2)]
    expected_rings = {0: corners, 1: corners[::-1], 3: [(5, 2), (1, 2)]}
    vertices_df = boundaries.boundary_vertices(spark, source_dir)
    assert collect_sorted_rows(vertices_df, "ring_index", "vertex_index", "x", "y") == [
        (ring_index, i, *corner)
        for ring_index in expected_rings
        for i, corner in enumerate(expected_rings[ring_index])
    ]


def test_detects_holes_and_islands_regardless_of_ring_order_and_winding(spark, source):
    touching_arc = [[0, 4], [-2, 0], [0, 2], [2, -2]]
    arcs = [
        make_square_arc(4, 4, 2),
        make_square_arc(0, 0, 10),
        make_square_arc(2, 2, 6),
        make_square_arc(20, 0, 10),
        touching_arc,
    ]
    source_dir = source(
        maps=make_map_documents(make_polygon_topojson(arcs, [[0], [-2], [2], [3], [4]]))
    )
    measures = boundaries.boundary_measures(spark, source_dir).first()
    assert (measures.closed_rings, measures.holes, measures.outline_ring) == (5, 1, 1)
    assert measures.area == (4 + 100 - 36 + 100 + 2) * 0.5 * 0.25


def test_quarantines_malformed_documents_and_skips_unsupported_geometries(
    spark, source, output
):
    topology = make_square_topology((0, 0), ["Região 1"])
    topology["objects"]["regions"]["geometries"][:0] = [
        None,
        {"type": "LineString", "arcs": [0]},
    ]
    topology["objects"]["point"] = {"type": "Point", "coordinates": [1, 2]}
    valid_json = json.dumps(topology)
    malformed_docs = [
        "",
        "null",
        valid_json[:-1],
        valid_json + "}",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        json.dumps({**topology, "objects": []}),
        json.dumps({**topology, "arcs": None}),
        json.dumps({**topology, "arcs": [None]}),
        json.dumps({**topology, "arcs": [[[1, 2.5]]]}),
        json.dumps({**topology, "arcs": [[[1, 2, 3]]]}),
        json.dumps(
            {**topology, "transform": {"scale": [1, None], "translate": [0, 0]}}
        ),
        json.dumps(
            {**topology, "transform": {"scale": [1, float("nan")], "translate": [0, 0]}}
        ),
    ]
    features_df = boundaries.boundary_features(
        spark, source(maps=make_map_documents(valid_json, *malformed_docs)), output
    )
    assert collect_sorted_rows(
        features_df, "doc_id", "feature_index", "regiao_nome"
    ) == [("00", 2, "Região 1")]
    quarantined_df = Store(spark, output).read(boundaries.UNREADABLE_TABLE)
    assert [
        row[1] for row in collect_sorted_rows(quarantined_df, "doc_id", "topojson")
    ] == malformed_docs


def test_region_layer_contains_decoded_rings(spark, source, output):
    source_dir = source(
        maps=make_map_documents(
            make_polygon_topojson([make_square_arc(0, 0, 4)], [[0], [7], [-1]])
        )
    )
    layers.region_map_layer(spark, source_dir, output)
    ring = [[1, 2], [3, 2], [3, 3], [1, 3], [1, 2]]
    layer_df = layers.read_layer(Store(spark, output), layers.REGION_LAYER, CITY)
    assert layer_df.first().outline == [(0, "shell", ring), (2, "shell", ring[::-1])]


def test_region_layer_orders_shell_before_its_hole(spark, source, output):
    arcs = [
        make_square_arc(2, 2, 6),
        make_square_arc(0, 0, 10),
        make_square_arc(4, 4, 2),
        [[20, 0], [1, 0]],
    ]
    source_dir = source(
        maps=make_map_documents(make_polygon_topojson(arcs, [[0], [3], [2], [1]]))
    )
    layers.region_map_layer(spark, source_dir, output)
    outline = (
        layers.read_layer(Store(spark, output), layers.REGION_LAYER, CITY)
        .first()
        .outline
    )
    assert [ring[:2] for ring in outline] == [
        (3, "shell"),
        (0, "hole"),
        (2, "shell"),
        (1, "open"),
    ]


def test_point_layer_read_prunes_files_by_municipality(spark, source, output):
    all_points_df = layers.facility_map_points(
        spark, source(**make_edge_case_tables()), output
    )
    city_df = layers.read_layer(Store(spark, output), layers.POINT_LAYER, CITY)
    assert collect_sorted_rows(city_df) == collect_sorted_rows(
        all_points_df.filter(all_points_df.municipio == CITY)
    )
    assert 0 < len(city_df.inputFiles()) < len(all_points_df.inputFiles())


def signed_area(ring: list) -> float:
    points = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in zip(points, points[1:])) / 2


def read_exported_features(spark, output: str) -> dict[tuple, dict]:
    lines_df = spark.read.text(
        Store(spark, output).latest().paths(layers.GEOJSON_LAYER)
    )
    features = [json.loads(line) for (line,) in lines_df.collect()]
    return {
        tuple(feature["properties"][key] for key in POLYGON_KEY): feature
        for feature in features
    }


def test_exported_holes_follow_smallest_enclosing_shell_with_opposite_winding(
    spark, source, output
):
    zero_area_arc = [[30, 0], [1, 0], [2, 0], [-3, 0]]
    arcs = [
        make_square_arc(6, 6, 2),
        make_square_arc(2, 2, 12),
        make_square_arc(0, 0, 16),
        make_square_arc(4, 4, 8),
        zero_area_arc,
    ]
    rings = [[0], [-2], [-3], [3], [4]]
    maps = make_map_documents(
        make_polygon_topojson(arcs, rings, (1, 1)),
        make_polygon_topojson(arcs, rings, (1, -1)),
    )
    exported_df = layers.export_region_geojson(spark, source(maps=maps), output)
    assert collect_sorted_rows(
        exported_df.filter("doc_id = '00'"), "ring_index", "role", "shell_ring"
    ) == [
        (0, "hole", 3),
        (1, "hole", 2),
        (2, "shell", 2),
        (3, "shell", 3),
        (4, "shell", 4),
    ]
    features = read_exported_features(spark, output)
    assert len(features) == Store(spark, output).read(layers.GEOJSON_LAYER).count() == 2
    for feature in features.values():
        polygons, properties = feature["geometry"]["coordinates"], feature["properties"]
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "MultiPolygon",
        )
        assert (properties["municipio"], properties["regiao_descricao"]) == (CITY, None)
        assert [list(map(signed_area, polygon)) for polygon in polygons] == [
            [256, -144],
            [64, -4],
            [0],
        ]
        assert polygons[2] == [[[31, 2], [32, 2], [34, 2], [31, 2]]]


def test_export_quarantines_invalid_rings_and_malformed_documents(
    spark, source, output
):
    crossing_arcs = [
        make_square_arc(4, 4, -4),
        make_square_arc(2, 2, 4),
        [[20, 0], [1, 0]],
    ]
    source_dir = source(
        maps=make_map_documents(
            make_polygon_topojson(crossing_arcs, [[0], [1], [2], [9]]), "{"
        )
    )
    exported_df = layers.export_region_geojson(spark, source_dir, output)
    assert (
        collect_sorted_rows(exported_df, "role", "shell_ring") == [("hole", None)] * 2
    )
    assert not read_exported_features(spark, output)
    store = Store(spark, output)
    rejected_rings = collect_sorted_rows(
        store.read(layers.REJECTED_RING_TABLE), "ring_index", "reason"
    )
    assert rejected_rings == list(enumerate(["no_shell", "no_shell", "open", "broken"]))
    assert collect_sorted_rows(store.read(boundaries.UNREADABLE_TABLE), "doc_id") == [
        ("01",)
    ]


def test_signed_ring_areas_sum_to_measured_feature_area(spark, output):
    source_dir = get_sample_folder("sf0.01")
    layers.export_region_geojson(spark, source_dir, output)
    exported_areas = {
        key: sum(
            signed_area(ring)
            for polygon in feature["geometry"]["coordinates"]
            for ring in polygon
        )
        for key, feature in read_exported_features(spark, output).items()
    }
    measured_rows = collect_sorted_rows(
        boundaries.boundary_measures(spark, source_dir), *POLYGON_KEY, "area"
    )
    assert exported_areas and exported_areas == pytest.approx(
        {row[:-1]: row[-1] for row in measured_rows}
    )

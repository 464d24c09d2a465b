"""Jobs that decode, measure and audit the region maps, and assign facilities to regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators import topology
from wardlens.operators.containment import find_enclosing_rings
from wardlens.operators.joins import lookup
from wardlens.operators.topology import (
    EDGE_ENDPOINT_COLUMNS,
    POLYGON_KEY,
    RING_KEY,
    decode_coordinate_sql,
)
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize, materialize_all
from wardlens.sources.store import Store

UNREADABLE_TABLE = "unreadable_maps"


def _load_map_documents(spark: SparkSession, source: str) -> DataFrame:
    return topology.parse_maps(Study(spark, source).maps)


def boundary_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the map documents into one row per region polygon.

    Documents that are truncated or lack objects, arcs or a transform go to a quarantine table.
    """
    documents = _load_map_documents(spark, source)
    Store(spark, output).publish(
        UNREADABLE_TABLE, topology.get_unreadable_documents(documents)
    )
    return topology.extract_polygons(documents)


def boundary_vertices(spark: SparkSession, source: str) -> DataFrame:
    """Decode the arcs of every region polygon into one row per ring vertex.

    Rings that reference a missing arc produce no rows; open rings are returned as is.
    """
    return topology.explode_vertices(
        topology.decode_rings(_load_map_documents(spark, source))
    )


def region_adjacency(spark: SparkSession, source: str) -> DataFrame:
    """Find adjacent regions and their border lengths from the arcs they share."""
    return topology.find_shared_borders(_load_map_documents(spark, source))


def boundary_measures(spark: SparkSession, source: str) -> DataFrame:
    """Compute each polygon's area, perimeter and bounding box, and find its outer ring and holes.

    Ring order and winding direction are not meaningful here: the outer ring is the largest closed
    ring, and a hole is a ring whose first vertex lies inside an odd number of the others.
    """
    edges = topology.extract_closed_ring_edges(
        materialize(topology.decode_rings(_load_map_documents(spark, source)))
    )
    bbox_aggs = [(agg, axis) for agg in ("min", "max") for axis in "xy"]
    rings = topology.closed_rings(
        edges,
        F.expr(
            "sum(hypot((x2 - x1) * grid.scale_x, (y2 - y1) * grid.scale_y)) AS length"
        ),
        *(
            F.expr(f"{agg}({decode_coordinate_sql(axis + '1', axis)}) AS {agg}_{axis}")
            for agg, axis in bbox_aggs
        ),
    )
    return rings.groupBy(*POLYGON_KEY).agg(
        F.expr("int(count(*)) AS closed_rings"),
        F.expr("int(count_if(is_hole)) AS holes"),
        F.expr("min(struct(-area, ring_index)).ring_index AS outline_ring"),
        F.expr("sum(if(is_hole, -area, area)) AS area"),
        F.expr("sum(length) AS perimeter"),
        *(F.expr(f"{agg}({agg}_{axis}) AS {agg}_{axis}") for agg, axis in bbox_aggs),
    )


def audit_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Check each map document for corruption and for mismatches with the gazetteer's regions.

    ``missing_regions`` counts the regions absent from every readable map of the municipality. All
    counts are null for an unreadable document.
    """
    study = Study(spark, source)
    region_key = ["municipio", "regiao_nome"]
    documents = topology.parse_maps(study.maps)
    features = topology.extract_polygons(documents)
    known_regions = study.neighbourhoods.selectExpr(
        *region_key, "true AS known"
    ).distinct()

    polygon_counts = (
        lookup(features, known_regions, region_key)
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS polygons"),
            F.expr("count_if(isnull(known)) AS unknown_polygons"),
        )
    )
    invalid_ring_counts = (
        topology.decode_rings(documents)
        .groupBy("doc_id")
        .agg(
            *(
                F.expr(f"count_if(state = '{state}') AS {state}_rings")
                for state in ("broken", "open")
            )
        )
    )
    missing_region_counts = (
        known_regions.join(
            features.select(*region_key).distinct(), region_key, "left_anti"
        )
        .groupBy("municipio")
        .agg(F.count("*").alias("missing_regions"))
    )
    document_stats = documents.join(polygon_counts, "doc_id", "left").join(
        invalid_ring_counts, "doc_id", "left"
    )
    count_columns = (
        "polygons",
        "broken_rings",
        "open_rings",
        "unknown_polygons",
        "missing_regions",
    )
    return lookup(document_stats, missing_region_counts, ["municipio"]).selectExpr(
        "doc_id",
        "municipio",
        "readable",
        *(
            f"if(readable, coalesce({column}, 0), NULL) AS {column}"
            for column in count_columns
        ),
    )


def locate_facilities_in_regions(spark: SparkSession, source: str) -> DataFrame:
    """Find each facility's map region by point-in-polygon and compare it with its address region.

    A polygon contains a point that lies in an odd number of its closed rings (the even-odd rule).
    The ``status`` is ``agree`` or ``conflict`` if both regions are known, and otherwise indicates
    what is missing.
    """
    study = Study(spark, source)
    documents = topology.parse_maps(topology.deduplicate_maps(study.maps))
    endpoint_exprs = [
        f"{decode_coordinate_sql(column, column[0])} AS {column}"
        for column in EDGE_ENDPOINT_COLUMNS
    ]
    facilities, edges, municipalities_with_map = materialize_all(
        study.current.selectExpr(
            "co_unidade",
            "municipio",
            "regiao_nome AS address_region",
            "double(longitude) AS x",
            "double(latitude) AS y",
        ),
        topology.extract_closed_ring_edges(topology.decode_rings(documents))
        .filter("regiao_nome IS NOT NULL")
        .selectExpr("municipio", "regiao_nome", *RING_KEY, *endpoint_exprs),
        topology.extract_polygons(documents)
        .filter("regiao_nome IS NOT NULL")
        .selectExpr("municipio", "true AS has_map")
        .distinct(),
    )
    points = facilities.filter("x IS NOT NULL").drop("address_region")
    map_regions = (
        find_enclosing_rings(points, edges, ["municipio"], ["regiao_nome", *RING_KEY])
        .groupBy("co_unidade", "regiao_nome", *POLYGON_KEY)
        .count()
        .filter("count % 2 = 1")
        .groupBy("co_unidade")
        .agg(F.min("regiao_nome").alias("map_region"))
    )
    return lookup(
        facilities.join(map_regions, "co_unidade", "left"),
        municipalities_with_map,
        ["municipio"],
    ).selectExpr(
        "co_unidade",
        "address_region",
        "map_region",
        """CASE
            WHEN x IS NULL THEN 'no_point'
            WHEN has_map IS NULL THEN 'no_map'
            WHEN map_region IS NULL THEN 'outside'
            WHEN address_region IS NULL THEN 'map_only'
            WHEN address_region = map_region THEN 'agree'
            ELSE 'conflict'
        END AS status""",
    )

"""Jobs that prepare map layers for a dashboard.

Pass the output folder of ``geocode_facilities`` as ``points`` to use the geocoded coordinates.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_MONTH
from wardlens.functions.codes import (
    MUNICIPALITY_BUCKETS,
    bucket_name,
    municipality_bucket,
)
from wardlens.functions.measures import sum_columns
from wardlens.operators import geojson, topology
from wardlens.operators.facilities import SUPPLY, supply_measures, with_code_lists
from wardlens.operators.reports import profile_measures
from wardlens.plans.boundaries import UNREADABLE_TABLE
from wardlens.plans.study import Study
from wardlens.sources.scratch import materialize, run_concurrently
from wardlens.sources.store import PARTITION_COLUMN, Store

REGION_LAYER = "region_map_layer"
POINT_LAYER = "facility_map_points"
GEOJSON_LAYER = "region_geojson"
REJECTED_RING_TABLE = "rejected_rings"

# Each zoom level's cells nest exactly within those of the previous level.
CELLS_PER_DEGREE = [1, 10, 100]


def _publish_layer(store: Store, name: str, rows: DataFrame) -> DataFrame:
    """Publish a layer clustered by municipality so that :func:`read_layer` scans little data.

    Partitioning by municipality would create thousands of small files. Instead, municipalities are
    hashed into a few buckets and sorted within files, so min/max statistics enable data skipping.
    """
    clustered = (
        rows.withColumn(PARTITION_COLUMN, municipality_bucket("municipio"))
        .hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, "municipio")
    )
    return store.publish(
        name, clustered, [str(bucket) for bucket in range(MUNICIPALITY_BUCKETS)]
    )


def read_layer(store: Store, name: str, municipality: str) -> DataFrame:
    """Read one municipality's rows from a published layer."""
    return store.read(name, [bucket_name(municipality)]).filter(
        F.col("municipio") == municipality
    )


def region_map_layer(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Publish every region polygon with its decoded rings and its region's measures.

    The stored ``outline`` column marks each ring as a shell or hole for rendering, and is dropped
    from the returned rows. Polygons that match no known region are kept, with zero capacity rows
    and null measures.
    """
    study = Study(spark, source, month)
    region_key = ["municipio", "regiao_nome"]

    def compute_measures() -> DataFrame:
        capacity = study.capacity.groupBy(*region_key).agg(
            F.count("*").alias("capacity_rows"), *sum_columns("leitos", "leitos_sus")
        )
        profiles = study.neighbourhoods.groupBy(*region_key).agg(*profile_measures())
        return materialize(profiles.join(capacity, region_key, "left"))

    def decode_polygons() -> DataFrame:
        documents = topology.parse_maps(study.maps)
        polygons = topology.extract_polygons(documents)
        outlines = topology.build_outlines(documents)
        return materialize(polygons.join(outlines, list(topology.POLYGON_KEY), "left"))

    layer = topology.attach_boundaries(
        *run_concurrently(spark, [compute_measures, decode_polygons])
    ).select(
        *topology.POLYGON_KEY,
        *region_key,
        "vertex_count",
        "populacao",
        "renda_media",
        "poder_aquisitivo",
        "capacity_rows",
        "leitos",
        "leitos_sus",
        "outline",
    )
    layer = layer.fillna(0, ["vertex_count", "capacity_rows"])
    return _publish_layer(Store(spark, output), REGION_LAYER, layer).drop("outline")


def export_region_geojson(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the region maps as newline-delimited GeoJSON MultiPolygon features.

    Returns each closed ring with its role, its shell and its coordinates in correct winding order.
    Unreadable documents, open or broken rings and holes without a shell go to quarantine tables.
    """
    documents = topology.parse_maps(Study(spark, source).maps)
    polygons = topology.extract_polygons(documents).select(*geojson.PROPERTIES)
    decoded_rings = materialize(topology.decode_rings(documents))
    rings = materialize(geojson.orient_rings(decoded_rings))
    unclosed_rings = decoded_rings.filter("state != 'closed'").select(
        *topology.RING_KEY, "state"
    )
    orphan_holes = rings.filter("shell_ring IS NULL").selectExpr(
        *topology.RING_KEY, "'no_shell' AS state"
    )
    rejected = unclosed_rings.unionByName(orphan_holes).withColumnRenamed(
        "state", "reason"
    )
    with Store(spark, output).release() as release:
        writes = [
            partial(
                release.replace_text,
                GEOJSON_LAYER,
                geojson.build_features(rings, polygons),
            ),
            partial(release.replace, REJECTED_RING_TABLE, rejected),
            partial(
                release.replace,
                UNREADABLE_TABLE,
                topology.get_unreadable_documents(documents),
            ),
        ]
        run_concurrently(spark, writes)
    return rings.join(polygons, list(topology.POLYGON_KEY)).select(
        *topology.RING_KEY,
        "municipio",
        "regiao_nome",
        "role",
        "shell_ring",
        "coordinates",
    )


def facility_map_points(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    month: str = DEFAULT_MONTH,
    points: str | None = None,
) -> DataFrame:
    """Publish one map point per facility, with its beds and its service and accreditation codes."""
    study = Study(spark, source, month, points=points)
    facilities = study.current.filter("latitude IS NOT NULL").select(
        "co_unidade",
        "municipio",
        "regiao_nome",
        "no_fantasia",
        "tipo_estabelecimento",
        "atende_sus",
        "latitude",
        "longitude",
        "leitos",
        "leitos_sus",
    )
    points = with_code_lists(facilities, study.services, study.accreditations)
    return _publish_layer(Store(spark, output), POINT_LAYER, points)


def facility_density_grid(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    points: str | None = None,
) -> DataFrame:
    """Aggregate facilities and beds into grid cells at three zoom levels, for heat maps.

    Facilities are aggregated once at the finest resolution, then rolled up to the coarser levels.
    """
    max_resolution = max(CELLS_PER_DEGREE)
    axes = {"cell_x": "longitude", "cell_y": "latitude"}
    finest_cells = [
        F.expr(f"int(floor({axis} * {max_resolution})) AS {cell}")
        for cell, axis in axes.items()
    ]
    rollup_cells = [
        F.expr(f"int(floor({c} * cells_per_degree / {max_resolution})) AS {c}")
        for c in axes
    ]
    return (
        Study(spark, source, month, points=points)
        .latest.filter("latitude IS NOT NULL")
        .groupBy(*finest_cells)
        .agg(*supply_measures())
        .withColumn("cells_per_degree", F.explode(F.lit(CELLS_PER_DEGREE)))
        .groupBy("cells_per_degree", *rollup_cells)
        .agg(*sum_columns(*SUPPLY))
    )

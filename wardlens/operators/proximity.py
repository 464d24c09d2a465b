"""Distance joins, aggregations and clustering, implemented as equi-joins on grid cells."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.functions.measures import sum_columns
from wardlens.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    bounding_box,
    chord_distance,
    arc_to_chord_km,
    min_chord_to_box,
    max_chord_to_box,
    make_point,
)
from wardlens.operators.graphs import connected_components
from wardlens.operators.joins import lookup, disable_broadcast
from wardlens.operators.nearest import EPSILON_KM, nearest
from wardlens.operators.relational import spread
from wardlens.sources.scratch import materialize

LOCATION_COLUMNS = ("latitude", "longitude")

# Diagonal of the boxes used to pre-aggregate targets, as a fraction of the search radius.
BOX_TO_RADIUS_RATIO = 0.4
# A box stores its targets in a single row, so boxes with more targets than this are split.
TARGETS_PER_BOX = 1024

_BITS_PER_AXIS = 21


def with_point(rows: DataFrame) -> DataFrame:
    """Keep the rows with valid coordinates and add a ``point`` column."""
    return rows.filter("latitude IS NOT NULL").withColumn(
        "point", evaluate_once(make_point())
    )


def aggregate_by_location(
    rows: DataFrame, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per valid location and ``keys``, with its ``point`` and the aggregates.

    Searches run on distinct locations, so many rows sharing a default coordinate cost the same as
    one row.
    """
    if aggregates:
        return with_point(rows.groupBy(*LOCATION_COLUMNS, *keys).agg(*aggregates))
    return with_point(rows.select(*LOCATION_COLUMNS, *keys).distinct())


def join_within_distance(
    origins: DataFrame,
    targets: DataFrame,
    distance_km: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on ``within`` and whose points are at most ``distance_km`` apart.

    Grid cells are cubes as wide as the search diameter, so an origin probes at most eight. Each
    target belongs to exactly one cell, so there are no duplicate pairs. The result keeps the
    origin's location.
    """
    radius = arc_to_chord_km(distance_km)
    cell_size = 2 * radius
    probes = origins
    for axis in AXES:
        first, last = (
            f"floor((point.{axis} {sign} {radius}D) / {cell_size}D)" for sign in "-+"
        )
        probes = probes.selectExpr(
            "*", f"explode(sequence({first}, {last})) AS cube_{axis}"
        )
    cell_columns = [f"cube_{axis}" for axis in AXES]
    indexed_targets = (
        targets.drop(*LOCATION_COLUMNS)
        .selectExpr(
            "*",
            *(f"floor(point.{axis} / {cell_size}D) AS cube_{axis}" for axis in AXES),
        )
        .withColumnRenamed("point", "target_point")
    )
    return (
        probes.join(disable_broadcast(indexed_targets), [*within, *cell_columns])
        .filter(f"{chord_distance('point', 'target_point')} <= {radius}D")
        .drop(*cell_columns, "target_point")
    )


def sum_within_distance(
    origins: DataFrame,
    targets: DataFrame,
    distance_km: float,
    value_columns: Sequence[str],
    each: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum ``value_columns`` over the targets within ``distance_km``, per origin and ``each``.

    An origin is keyed by its columns other than ``point``, and is omitted if no target is in range.
    Only targets that match it on the ``within`` columns count. Targets are pre-aggregated into small
    boxes: a box fully in range contributes its subtotal, and only boxes that cross the search
    boundary are exploded. Each box row embeds its targets, so origin-box pairs are never
    materialized or shuffled.
    """
    radius = arc_to_chord_km(distance_km)
    origin_keys = [column for column in origins.columns if column != "point"]
    group_keys = [*within, *each]
    box_keys = ["box", *group_keys]
    member = F.struct(*(f"point.{axis}" for axis in AXES), *value_columns)
    row_index = F.row_number().over(Window.partitionBy(*box_keys).orderBy("member")) - 1
    cell_id = _grid_cell_id(radius * BOX_TO_RADIUS_RATIO).alias("box")
    boxes = (
        spread(targets.select(cell_id, *group_keys, member.alias("member")), *box_keys)
        .withColumn("part", F.floor(row_index / TARGETS_PER_BOX))
        .groupBy(*box_keys, "part")
        .agg(
            *bounding_box("member", "member"),
            F.struct(
                *(F.sum(f"member.{name}").alias(name) for name in value_columns)
            ).alias("whole"),
            F.collect_list("member").alias("members"),
        )
    )
    is_contained = f"{max_chord_to_box('point', 'low', 'high')} <= {radius}D"
    return (
        _join_nearby_boxes(origins, boxes, distance_km, BOX_TO_RADIUS_RATIO, within)
        .withColumn(
            "member", F.expr(f"explode_outer(if({is_contained}, NULL, members))")
        )
        .filter(f"member IS NULL OR {chord_distance('point', 'member')} <= {radius}D")
        .groupBy(*origin_keys, *each)
        .agg(
            *(
                F.expr(f"sum(if(member IS NULL, whole.{c}, member.{c})) AS {c}")
                for c in value_columns
            )
        )
    )


def cluster_by_distance(locations: DataFrame, distance_km: float) -> DataFrame:
    """Add a ``cluster`` ID using single-linkage clustering with a ``distance_km`` threshold.

    All locations in a grid cell with that diagonal are connected, so the graph's nodes are cells
    rather than locations. A location links its cell to another if that cell's nearest location is
    within the threshold. At any density, each location is compared with a bounded number of cells
    and location pairs are never enumerated. ``locations`` is read several times.
    """
    locations = locations.withColumn(
        "node", _grid_cell_id(arc_to_chord_km(distance_km))
    )
    members = locations.selectExpr("node AS other", "point", "0 AS target")
    boxes = members.groupBy("other").agg(*bounding_box("point", "point"))
    nearby = _join_nearby_boxes(
        locations.select("node", "point"), boxes, distance_km, 1.0
    )
    probes = materialize(nearby.filter("other > node").select("node", "other", "point"))
    edges = nearest(probes, members, ["other"]).filter(
        F.col("distance_km") <= distance_km
    )
    return (
        lookup(locations, connected_components(edges), ["node"])
        .withColumn("cluster", F.coalesce("component", "node"))
        .drop("node", "component")
    )


def _grid_cell_id(diagonal_km: float) -> Column:
    """Return the ID of the cell containing ``point``, in a cubic grid with that cell diagonal."""
    cell_size = diagonal_km / math.sqrt(3)
    if cell_size * 2**_BITS_PER_AXIS <= 2 * EARTH_RADIUS_KM:
        raise ValueError(f"cubes of {diagonal_km} km are too small to number")
    indices = [
        f"floor((point.{axis} + {EARTH_RADIUS_KM}D) / {cell_size}D)" for axis in AXES
    ]
    return F.expr(
        " + ".join(
            f"shiftleft({n}, {i * _BITS_PER_AXIS})" for i, n in enumerate(indices)
        )
    )


def _join_nearby_boxes(
    origins: DataFrame,
    boxes: DataFrame,
    distance_km: float,
    box_to_radius_ratio: float,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join origins to the boxes within ``distance_km``, given the maximum relative box diagonal."""
    centre = ", ".join(f"(low.{axis} + high.{axis}) / 2 AS {axis}" for axis in AXES)
    centres = boxes.selectExpr("*", f"struct({centre}) AS point")
    # Every point in a box is within half its diagonal of the centre; the extra 1% is a safety margin.
    candidates = join_within_distance(
        origins, centres, distance_km * (1.01 + box_to_radius_ratio / 2), within
    )
    min_distance = min_chord_to_box("point", "low", "high")
    return candidates.filter(
        f"{min_distance} <= {arc_to_chord_km(distance_km) + EPSILON_KM}D"
    )

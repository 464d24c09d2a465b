"""Geocodes facilities from their original, corrected or imputed coordinates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sphere import (
    bounding_box,
    chord_distance,
    arc_to_chord_km,
    min_chord_to_box,
    valid_coordinates,
)
from wardlens.operators.joins import lookup
from wardlens.operators.nearest import nearest
from wardlens.operators.proximity import (
    LOCATION_COLUMNS,
    aggregate_by_location,
    with_point,
)
from wardlens.operators.running import running_total
from wardlens.sources.schemas import DEGREES
from wardlens.sources.scratch import materialize

# Name of the published table of facility coordinates.
POINTS_TABLE = "facility_points"

# Candidate interpretations of the source latitude and longitude, in priority order.
COORDINATE_VARIANTS = {
    "given": ("nu_latitude", "nu_longitude"),
    "longitude_sign": ("nu_latitude", "-nu_longitude"),
    "latitude_sign": ("-nu_latitude", "nu_longitude"),
    "both_signs": ("-nu_latitude", "-nu_longitude"),
    "swapped": ("nu_longitude", "nu_latitude"),
}
POSTCODE_DIGITS = 8

_POSTCODE_AREA_KEY = ["municipio", "postcode"]


def geocode(
    facilities: DataFrame, neighbourhoods: DataFrame, max_distance_km: float
) -> DataFrame:
    """Return ``latitude``, ``longitude`` and ``point_source`` for neighbourhood-joined facilities.

    Uses the first of the ``COORDINATE_VARIANTS`` within ``max_distance_km`` of a neighbourhood in
    the facility's municipality. Falls back to the median ``given`` point of its ``postcode``, then
    to the centre of its ``neighbourhood``. Otherwise ``point_source`` is ``none``.
    """
    raw_points = materialize(
        facilities.select(
            "co_unidade",
            "municipio",
            "bairro_cod_correios",
            _postcode(),
            *COORDINATE_VARIANTS["given"],
        )
    )
    plausible = _select_plausible_coordinates(
        raw_points, neighbourhoods, max_distance_km
    )
    validated = materialize(raw_points.join(plausible, "co_unidade", "left"))
    given = validated.filter("reading.point_source = 'given'")
    unresolved = validated.filter("reading IS NULL")
    postcode_points = lookup(
        given,
        unresolved.select(*_POSTCODE_AREA_KEY).distinct(),
        _POSTCODE_AREA_KEY,
        "inner",
    )
    medians = group_medians(
        postcode_points.select(*_POSTCODE_AREA_KEY, "reading.*"),
        _POSTCODE_AREA_KEY,
        LOCATION_COLUMNS,
    )
    centres = neighbourhoods.filter("latitude IS NOT NULL")
    for point_source, points, join_keys in (
        ("postcode", medians, _POSTCODE_AREA_KEY),
        ("neighbourhood", centres, ["bairro_cod_correios"]),
    ):
        coordinates = [
            F.col(axis).cast(DEGREES).alias(axis) for axis in LOCATION_COLUMNS
        ]
        fallback = F.struct(F.lit(point_source).alias("point_source"), *coordinates)
        with_fallback = lookup(
            unresolved, points.select(*join_keys, fallback.alias("offer")), join_keys
        )
        unresolved = with_fallback.withColumn(
            "reading", F.coalesce("reading", "offer")
        ).drop("offer")
    geocoded = validated.filter("reading IS NOT NULL").unionByName(unresolved)
    return geocoded.select("co_unidade", "municipio", "reading.*").fillna(
        {"point_source": "none"}
    )


def with_geocoded_points(facilities: DataFrame, geocoded: DataFrame) -> DataFrame:
    """Overwrite coordinates with the :func:`geocode` results, keeping the originals if none exist."""
    points = geocoded.select("co_unidade", F.struct(*LOCATION_COLUMNS).alias("found"))
    coordinates = {axis: F.coalesce(f"found.{axis}", axis) for axis in LOCATION_COLUMNS}
    return (
        facilities.join(points, "co_unidade", "left")
        .withColumns(coordinates)
        .drop("found")
    )


def _postcode() -> Column:
    digits = F.regexp_replace("co_cep", "[^0-9]", "")
    return F.when(F.length(digits) == POSTCODE_DIGITS, digits).alias("postcode")


def _select_plausible_coordinates(
    facilities: DataFrame, neighbourhoods: DataFrame, max_distance_km: float
) -> DataFrame:
    """Return the first plausible coordinate variant, as ``reading``, of each facility that has one.

    Nearly every variant is either close to its municipality's reference neighbourhood (``witness``)
    or far from the bounding box of all its neighbourhoods. Only the remaining variants need a
    nearest-neighbour search.
    """
    stack_args = ", ".join(
        f"{priority}, '{name}', {', '.join(COORDINATE_VARIANTS[name])}"
        for priority, name in enumerate(COORDINATE_VARIANTS)
    )
    stack_expr = f"stack({len(COORDINATE_VARIANTS)}, {stack_args}) AS (turn, point_source, north, east)"
    variants = facilities.selectExpr("*", stack_expr).withColumns(
        valid_coordinates("north", "east")
    )
    centres = aggregate_by_location(neighbourhoods, keys=["municipio"]).withColumn(
        "target", F.lit(0)
    )
    extents = centres.groupBy("municipio").agg(
        F.min("point").alias("witness"), *bounding_box("point", "point")
    )
    max_chord = f"{arc_to_chord_km(max_distance_km)}D"
    candidates = materialize(
        lookup(with_point(variants), extents, ["municipio"])
        .filter(
            f"witness IS NULL OR {min_chord_to_box('point', 'low', 'high')} <= {max_chord}"
        )
        .selectExpr(
            *("co_unidade", "municipio", "turn", "point"),
            "struct(point_source, latitude, longitude) AS reading",
            f"witness IS NULL OR {chord_distance('point', 'witness')} <= {max_chord} AS is_certain",
        )
    )
    with_nearest = nearest(
        candidates.filter("NOT is_certain"), centres, within=["municipio"]
    )
    confirmed = with_nearest.filter(F.col("distance_km") <= max_distance_km)
    plausible = candidates.filter("is_certain").unionByName(
        confirmed, allowMissingColumns=True
    )
    return plausible.groupBy("co_unidade").agg(
        F.min_by("reading", "turn").alias("reading")
    )


def group_medians(
    rows: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each decimal column's exact median per group, without collecting a group in one task."""
    unpivoted = rows.unpivot(list(group_keys), list(columns), "axis", "value")
    counts = unpivoted.groupBy(*unpivoted.columns).count()
    median_rows = running_total(
        counts, [*group_keys, "axis"], ["value"], F.col("count")
    ).filter("2 * before <= total AND 2 * (before + count) >= total")
    values = {
        column: F.when(F.col("axis") == column, F.col("value")) for column in columns
    }
    return median_rows.groupBy(*group_keys).agg(
        *(F.avg(value).alias(c) for c, value in values.items())
    )

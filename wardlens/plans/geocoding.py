"""Job that geocodes facilities with missing or invalid coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import extract_municipality_code
from wardlens.operators.facilities import get_latest_versions, join_neighbourhoods
from wardlens.operators.geocoding import POINTS_TABLE, geocode
from wardlens.operators.proximity import LOCATION_COLUMNS
from wardlens.plans.study import Study
from wardlens.sources.store import Store


def geocode_facilities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    distance_km: float = 50.0,
) -> DataFrame:
    """Publish each facility's coordinates: original, repaired, or from postcode or neighbourhood.

    A point is plausible if it is within ``distance_km`` of a neighbourhood in its municipality, or
    if no neighbourhood there has coordinates. Repairs fix flipped signs and swapped coordinates,
    and ``point_source`` records the method used. The registry is not modified: to use the results
    in maps and distance indicators, pass this ``output`` folder as their ``points`` argument.
    """
    study = Study(spark, source)
    latest = get_latest_versions(study.cleaned).withColumn(
        "municipio", extract_municipality_code()
    )
    geocoded = geocode(
        join_neighbourhoods(latest, study.neighbourhoods),
        study.neighbourhoods,
        distance_km,
    )
    published = Store(spark, output).publish(POINTS_TABLE, geocoded)
    return published.withColumns(
        {column: F.col(column).cast("double") for column in LOCATION_COLUMNS}
    )

"""Builds facility validity periods (SCD Type 2) and joins bed reports to them point-in-time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.measures import sum_positive
from wardlens.functions.months import date_to_month_index, to_utc_date
from wardlens.operators.beds import aggregate_by_facility_month
from wardlens.operators.facilities import (
    VERSION_RANKING,
    join_neighbourhoods,
    standardize,
)
from wardlens.operators.relational import get_top_row_per_key
from wardlens.operators.running import range_partition
from wardlens.sources.scratch import materialize

# A change in any of these columns starts a new validity period.
TRACKED_COLUMNS = (
    "bairro_cod_correios",
    "no_fantasia",
    "tipo_estabelecimento",
    "tipo_prestador",
    "atende_sus",
    "latitude",
    "longitude",
)


def extract_facility_states(
    registry: DataFrame, neighbourhoods: DataFrame
) -> DataFrame:
    """Return each facility's ``state`` at each update ``time``, taken from the top-ranked row."""
    time_col, *tiebreakers = VERSION_RANKING
    deduplicated = get_top_row_per_key(
        registry.filter("co_unidade IS NOT NULL"), ["co_unidade", time_col], tiebreakers
    )
    return join_neighbourhoods(standardize(deduplicated), neighbourhoods).select(
        "co_unidade",
        F.col(time_col).alias("time"),
        F.struct(*TRACKED_COLUMNS).alias("state"),
    )


def build_validity_periods(states: DataFrame) -> DataFrame:
    """Collapse consecutive equal states from :func:`extract_facility_states` into numbered versions.

    Null times sort first. Each ``version`` covers [``valid_from``, ``valid_to``); the first has a
    null start and the last a null end. To avoid sorting a whole facility in one task, its rows are
    range-partitioned and each range is processed independently, using one summary row per range to
    carry values across range boundaries.
    """
    partition_keys = ["co_unidade", "_range"]
    range_window = Window.partitionBy(*partition_keys).orderBy("time")
    facility_window = Window.partitionBy("co_unidade").orderBy("_range")

    partitioned = range_partition(states, ["co_unidade", "time"])
    previous_range_states = (
        partitioned.groupBy(*partition_keys)
        .agg(F.expr("max(struct(time, state)).state AS closing"))
        .select(
            *partition_keys, F.lag("closing").over(facility_window).alias("inherited")
        )
        .filter("inherited IS NOT NULL")
    )
    changes = materialize(
        partitioned.join(previous_range_states, partition_keys, "left")
        .withColumn(
            "previous", F.coalesce(F.lag("state").over(range_window), "inherited")
        )
        .filter("NOT state <=> previous")
        .select(*partitioned.columns)
    )
    range_summaries = (
        changes.groupBy(*partition_keys)
        .agg(F.count("*").alias("changes"), F.min("time").alias("opening"))
        .select(
            *partition_keys,
            (F.sum("changes").over(facility_window) - F.col("changes")).alias(
                "earlier"
            ),
            F.lead("opening").over(facility_window).alias("next_opening"),
        )
    )
    version = (F.col("earlier") + F.row_number().over(range_window)).cast("int")
    return changes.join(range_summaries, partition_keys).select(
        "co_unidade",
        version.alias("version"),
        F.when(version > 1, F.col("time")).alias("valid_from"),
        F.coalesce(F.lead("time").over(range_window), "next_opening").alias("valid_to"),
        "state.*",
    )


def _first_month_from(timestamp_col: str) -> Column:
    """Return the index of the first month that starts at or after the timestamp, in UTC."""
    previous_microsecond = F.timestamp_micros(F.unix_micros(timestamp_col) - 1)
    return date_to_month_index(to_utc_date(previous_microsecond)) + 1


def join_as_of_month_start(monthly: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each facility and ``month`` row to the period that was valid at the start of the month.

    Periods that contain no month start are filtered out first, so both sides of a facility's join
    are bounded by the number of months, however often the facility changes.
    """
    month_ranges = periods.withColumns(
        {
            "since": _first_month_from("valid_from"),
            "until": _first_month_from("valid_to"),
        }
    ).filter("coalesce(since < until, true)")
    return (
        monthly.join(month_ranges, "co_unidade")
        .filter("coalesce(month >= since, true) AND coalesce(month < until, true)")
        .drop("since", "until")
    )


def with_bed_months(periods: DataFrame, beds: DataFrame) -> DataFrame:
    """Add ``bed_months`` and ``sus_bed_months``, over the reported months that start in each period.

    ``bed_months`` counts those months and ``sus_bed_months`` sums their SUS beds. ``periods`` is
    read twice.
    """
    version_keys = ["co_unidade", "version"]
    period_totals = (
        join_as_of_month_start(
            aggregate_by_facility_month(beds, sum_positive("qt_sus").alias("sus_beds")),
            periods,
        )
        .groupBy(*version_keys)
        .agg(
            F.count("*").alias("bed_months"), F.sum("sus_beds").alias("sus_bed_months")
        )
    )
    return periods.join(period_totals, version_keys, "left").fillna(
        0, ["bed_months", "sus_bed_months"]
    )

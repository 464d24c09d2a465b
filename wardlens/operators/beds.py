"""Filters and aggregates the monthly bed reports."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.codes import extract_municipality_code
from wardlens.functions.measures import sum_positive
from wardlens.functions.months import is_valid_month, month_index, parse_month
from wardlens.operators.changes import checksum, row_hash
from wardlens.operators.joins import lookup
from wardlens.operators.relational import get_top_row_per_key, spread
from wardlens.sources.schemas import BED_COLUMNS

BED_KEY = ("co_unidade", "competencia", "co_leito")
BED_RANKING = ("dt_atualizacao", "qt_exist", "qt_sus")


def has_valid_facility_month() -> Column:
    """Return whether a bed row has a facility code and a valid month. Never null."""
    return (F.isnotnull("co_unidade") & is_valid_month("competencia")).eqNullSafe(True)


def positive_bed_sums() -> list[Column]:
    """Return the ``leitos`` and ``leitos_sus`` sums, excluding negative counts as data errors."""
    return [
        sum_positive("qt_exist").alias("leitos"),
        sum_positive("qt_sus").alias("leitos_sus"),
    ]


def aggregate_by_facility_month(beds: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate by facility and valid ``competencia``, adding the month index as ``month``."""
    monthly = (
        beds.filter(has_valid_facility_month())
        .groupBy("co_unidade", "competencia")
        .agg(*aggregates)
    )
    return monthly.withColumn("month", month_index("competencia"))


def aggregate_by_municipality_month(beds: DataFrame) -> DataFrame:
    """Count reporting ``facilities`` and sum positive beds per municipality and valid month."""
    return (
        beds.filter(has_valid_facility_month())
        .groupBy(extract_municipality_code().alias("municipio"), "competencia")
        .agg(F.count_distinct("co_unidade").alias("facilities"), *positive_bed_sums())
        .withColumn("month", month_index("competencia"))
    )


def corrected_counts(beds: DataFrame) -> DataFrame:
    """Return the latest report per facility, month and bed type, breaking ties by higher counts."""
    return get_top_row_per_key(beds, BED_KEY, BED_RANKING).select(*BED_COLUMNS)


def with_median_beds(counts: DataFrame) -> DataFrame:
    """Add ``usual_beds`` to :func:`corrected_counts`: the median positive count of other months.

    Each series has one row per month. Excluding one value shifts the median by at most half a rank,
    so the three middle values give every row's leave-one-out median without a self-join.
    """
    series_window = Window.partitionBy("co_unidade", "co_leito")
    size = F.count("beds").over(series_window)
    rank_offset = F.row_number().over(
        series_window.orderBy(F.asc_nulls_last("beds"))
    ) - F.floor(size / 2)
    middle_values = {
        name: F.max(F.when(F.col("place") == offset, F.col("beds"))).over(series_window)
        for offset, name in enumerate(("below", "centre", "above"))
    }
    lower = "if(below < beds, below, centre)"
    upper = "if(centre < beds, centre, above)"
    median = f"""CASE
        WHEN beds IS NULL THEN if(is_odd, centre, (below + centre) / 2)
        ELSE if(is_odd, ({lower} + {upper}) / 2, {lower})
    END"""
    return (
        counts.withColumn("beds", F.expr("if(qt_exist > 0, double(qt_exist), NULL)"))
        .withColumns({"place": rank_offset, "is_odd": size % 2 == 1})
        .withColumns(middle_values)
        .selectExpr(*counts.columns, f"{median} AS usual_beds")
    )


def filter_bed_rows(beds: DataFrame, facility: str, month: str) -> DataFrame:
    """Return raw rows for one facility and month. Both predicates are pushed down to Parquet."""
    return beds.filter(
        (F.col("co_unidade") == facility) & (F.col("competencia") == month)
    )


def bed_totals(beds: DataFrame) -> DataFrame:
    """Count rows and sum beds per facility and month as reported, without validating values."""
    keys = ["co_unidade", "competencia"]
    return (
        beds.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("bed_rows"),
            F.sum("qt_exist").alias("leitos"),
            F.sum("qt_sus").alias("leitos_sus"),
        )
    )


def bed_checksums(
    beds: DataFrame, months: Collection[str] | None = None
) -> dict[str, int]:
    """Return a checksum of the counts for each given month with rows (default: all valid months).

    Checksums are additive: the checksum of two row sets combined is the sum of their checksums.
    """
    month_filter = (
        is_valid_month("competencia")
        if months is None
        else F.col("competencia").isin(*months)
    )
    checksum_expr = checksum(row_hash(["co_unidade", "qt_exist", "qt_sus"]))
    checksums = (
        beds.filter(month_filter).groupBy("competencia").agg(checksum_expr).collect()
    )
    return {month: int(total) for month, total in checksums}


def facility_bed_total(beds: DataFrame, facility: str, month: str) -> DataFrame:
    """Return one facility's totals for one month, or no rows if it reported nothing."""
    return bed_totals(filter_bed_rows(beds, facility, month))


def join_period_inner(facilities: DataFrame, beds: DataFrame, month: str) -> DataFrame:
    """Inner join facilities to their bed totals for the given month."""
    return facilities.join(
        bed_totals(beds.filter(F.col("competencia") == month)), "co_unidade"
    )


def join_period_left(
    facilities: DataFrame,
    beds: DataFrame,
    months: Sequence[str],
    extra_join: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return each facility row once per month with that month's totals, or nulls if unreported.

    Monthly totals are pivoted into columns and unpivoted after the join, so the facilities are
    shuffled once rather than once per month. For the same reason ``extra_join``, an optional join
    that distributes its rows across all tasks, is applied before the unpivot.
    """
    for month in months:
        parse_month(month)
    sums = [
        F.expr(
            f"sum({column}) FILTER (WHERE competencia = '{month}') AS {column}_{index}"
        )
        for index, month in enumerate(months)
        for column in ("qt_exist", "qt_sus")
    ]
    totals = (
        beds.filter(F.col("competencia").isin(*months)).groupBy("co_unidade").agg(*sums)
    )
    stack_args = ", ".join(
        f"'{month}', qt_exist_{index}, qt_sus_{index}"
        for index, month in enumerate(months)
    )
    joined = lookup(facilities, totals, ["co_unidade"])
    if extra_join:
        joined = extra_join(joined)
    elif len(months) > 1:
        joined = spread(joined)
    unpivot_expr = (
        f"stack({len(months)}, {stack_args}) AS (competencia, leitos, leitos_sus)"
    )
    return joined.selectExpr("*", unpivot_expr).drop(*totals.columns[1:])

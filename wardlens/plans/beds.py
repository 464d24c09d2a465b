"""Jobs that query and aggregate the monthly bed reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.defaults import DEFAULT_FACILITY, DEFAULT_MONTH
from wardlens.functions.codes import extract_state_code
from wardlens.functions.measures import safe_divide, sum_positive
from wardlens.functions.months import format_month_index, previous_month
from wardlens.operators import beds
from wardlens.operators.relational import sort_report
from wardlens.plans.study import Study
from wardlens.sources.schemas import BEDS
from wardlens.sources.store import Store

BEDS_BY_FACILITY_TABLE = "bed_rows_by_facility"

SIZE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def lookup_bed_rows(
    spark: SparkSession,
    source: str,
    facility: str = DEFAULT_FACILITY,
    month: str = DEFAULT_MONTH,
    output: str | None = None,
) -> DataFrame:
    """Look up one facility's raw bed rows for one month, to trace a reported figure.

    The source is stored in arrival order, so a facility's rows are scattered throughout it. For
    repeated lookups, pass an ``output`` directory to cache a copy clustered by facility, from
    which a lookup reads about one row group. The copy is rebuilt when the source changes.
    """
    study = Study(spark, source)
    if output is None:
        return beds.filter_bed_rows(study.beds, facility, month)
    store = Store(spark, output)
    fingerprint = study.fingerprint(BEDS)
    if store.latest().notes.get(BEDS_BY_FACILITY_TABLE) != fingerprint:
        with store.release() as release:
            release.notes[BEDS_BY_FACILITY_TABLE] = fingerprint
            release.create(
                BEDS_BY_FACILITY_TABLE, study.beds.schema, lookup_key="co_unidade"
            )
            release.replace(
                BEDS_BY_FACILITY_TABLE, study.beds.hint("rebalance", "co_unidade")
            )
    return beds.filter_bed_rows(store.read(BEDS_BY_FACILITY_TABLE), facility, month)


def facility_month_bed_totals(
    spark: SparkSession,
    source: str,
    facility: str | None = None,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """Sum existing and SUS beds per facility and month, exactly as reported.

    If ``facility`` is given, only its rows for ``month`` are summed.
    """
    reports = Study(spark, source).beds
    if facility is None:
        return beds.bed_totals(reports)
    return beds.facility_bed_total(reports, facility, month)


def beds_by_facility(
    spark: SparkSession,
    source: str,
    month: str = DEFAULT_MONTH,
    municipality: str | None = None,
) -> DataFrame:
    """Return the month's bed totals for each registered facility that reported, sorted by code.

    As in the capacity fact, beds count once per registry row, so duplicate codes multiply totals.
    """
    study = Study(spark, source, month, municipality)
    registry_counts = study.in_scope(study.registry).groupBy("co_unidade").count()
    totals = beds.join_period_inner(registry_counts, study.beds, month).selectExpr(
        "co_unidade",
        "competencia",
        "leitos * count AS leitos",
        "leitos_sus * count AS leitos_sus",
    )
    return sort_report(totals, ["co_unidade"])


def monthly_bed_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly beds per municipality, with month-over-month and year-over-year changes.

    A change is null if the municipality reported nothing in the comparison month.
    """
    month_window = Window.partitionBy("municipio").orderBy("month")
    change_columns = [
        (
            F.col("leitos")
            - F.max("leitos").over(month_window.rangeBetween(-lag_months, -lag_months))
        ).alias(name)
        for name, lag_months in (("change_month", 1), ("change_year", 12))
    ]
    return beds.aggregate_by_municipality_month(Study(spark, source).beds).select(
        "municipio",
        "competencia",
        "facilities",
        "leitos",
        "leitos_sus",
        safe_divide("leitos_sus", "leitos").alias("sus_share"),
        *change_columns,
    )


def bed_reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find gaps in each facility's monthly reports, with the bed counts before and after each."""
    month_window = Window.partitionBy("co_unidade").orderBy("month")
    return (
        beds.aggregate_by_facility_month(
            Study(spark, source).beds, sum_positive("qt_exist").alias("leitos")
        )
        .withColumn("last", F.lag(F.struct("month", "leitos")).over(month_window))
        .filter("month > last.month + 1")
        .select(
            "co_unidade",
            format_month_index(F.expr("last.month + 1")).alias("first_missing"),
            format_month_index(F.expr("month - 1")).alias("last_missing"),
            F.expr("month - last.month - 1 AS months_missing"),
            F.expr("last.leitos AS leitos_before"),
            F.expr("leitos AS leitos_after"),
        )
    )


def lapsed_bed_reporters(
    spark: SparkSession, source: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """List registered facilities with a bed count for the previous month but not for ``month``.

    Their beds are missing from the month's figures, so these facilities need follow-up.
    """
    study = Study(spark, source, month)
    registered_codes = study.registry.select("co_unidade").distinct()
    return (
        beds.join_period_left(
            registered_codes, study.beds, [previous_month(month), month]
        )
        .filter("leitos IS NOT NULL")
        .groupBy("co_unidade")
        .agg(F.expr("max(struct(competencia, leitos, leitos_sus)) AS latest"))
        .filter(F.col("latest.competencia") != month)
        .select("co_unidade", "latest.*")
    )


def approx_bed_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of facility size, by month and state.

    Rows with a null state are national. Merging sketches avoids a full sort of each group.
    """
    reports = Study(spark, source).beds.filter("qt_exist > 0")
    facility_sizes = beds.aggregate_by_facility_month(
        reports, F.sum("qt_exist").alias("size")
    )
    quantiles = F.percentile_approx(
        "size", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        facility_sizes.withColumn("estado", extract_state_code())
        .groupingSets(
            [["competencia", "estado"], ["competencia"]], "competencia", "estado"
        )
        .agg(
            F.count("*").alias("facilities"),
            *(quantiles[i].alias(name) for i, name in enumerate(SIZE_QUANTILES)),
        )
    )

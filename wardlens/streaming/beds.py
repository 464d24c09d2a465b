"""Streaming jobs over the bed reports.

Reports can arrive many months late and none may be dropped, so these streams have no watermark.
Their tables are partitioned by month instead, and a batch rewrites only the affected partitions.
"""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.measures import per_10k, sum_columns
from wardlens.functions.months import (
    is_valid_month,
    month_index,
    date_to_month_index,
    format_month_index,
    to_utc_date,
)
from wardlens.operators.beds import has_valid_facility_month, positive_bed_sums
from wardlens.operators.joins import lookup
from wardlens.operators.relational import repeat_rows
from wardlens.plans.study import Study
from wardlens.sources.registry import stream_registry
from wardlens.sources.schemas import BED_COLUMNS, BEDS
from wardlens.sources.scratch import materialize, run_concurrently
from wardlens.sources.store import PARTITION_COLUMN, Release, Store, get_partition_names
from wardlens.streaming.sink import run_incremental_stream

REGION_BEDS_TABLE = "region_beds"
QUARANTINE_TABLE = "quarantined_bed_rows"
ARRIVALS_TABLE = "bed_arrivals"
SEEN_TABLE = "seen_bed_rows"
ALERTS_TABLE = "bed_drop_alerts"


def stream_region_beds(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain bed totals by region and month, adding late reports to their reporting month.

    Reports with an invalid month, or whose facility has no known region, go to a quarantine table.
    """
    study = Study(spark, source)
    store = Store(spark, output)
    region_keys = ["municipio", "regiao_nome"]

    @cache
    def get_facility_regions() -> DataFrame:
        return materialize(study.placed.select("co_unidade", *region_keys))

    def validate_and_aggregate(batch_df: DataFrame) -> DataFrame:
        reason = F.when(
            ~has_valid_facility_month(), "facility or month is missing or malformed"
        ).when(F.isnull("regiao_nome"), "facility has no known region")
        # Valid rows are stored only as totals; quarantined rows keep their original values.
        quarantine_record = F.when(
            reason.isNotNull(), F.struct(*BED_COLUMNS, reason.alias("reason"))
        )
        return (
            batch_df.join(get_facility_regions(), "co_unidade", "left")
            .groupBy(
                *region_keys, "competencia", quarantine_record.alias("quarantined")
            )
            .agg(F.count("*").alias("bed_rows"), *positive_bed_sums())
        )

    def add_sus_bed_rate(totals_df: DataFrame) -> DataFrame:
        rate = per_10k("leitos_sus").alias("leitos_sus_per_10k")
        return lookup(totals_df, study.region_populations, region_keys).select(
            *totals_df.columns, rate
        )

    def sum_monthly_totals(totals_df: DataFrame) -> DataFrame:
        grouped = totals_df.groupBy(*region_keys, "competencia")
        return add_sus_bed_rate(
            grouped.agg(*sum_columns("bed_rows", "leitos", "leitos_sus"))
        )

    def merge_reports(release: Release, reports_df: DataFrame) -> None:
        valid_df = reports_df.filter("quarantined IS NULL").drop("quarantined")
        invalid_df = reports_df.filter("quarantined IS NOT NULL").select(
            "quarantined", "bed_rows"
        )
        quarantined_df = repeat_rows(invalid_df, "bed_rows").select("quarantined.*")
        month = F.col("competencia")
        writes = [
            partial(
                release.merge,
                REGION_BEDS_TABLE,
                add_sus_bed_rate(valid_df),
                month,
                sum_monthly_totals,
            ),
            partial(release.append, QUARANTINE_TABLE, quarantined_df),
        ]
        run_concurrently(spark, writes)

    stream_df = stream_registry(spark, source, BEDS)
    run_incremental_stream(
        store,
        REGION_BEDS_TABLE,
        stream_df,
        merge_reports,
        prepare=validate_and_aggregate,
    )
    return store.read(REGION_BEDS_TABLE)


def stream_bed_arrivals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the received, distinct, malformed and late rows in the bed feed per UTC day.

    A report is late if it was sent after the end of the month following its reporting month. The
    deduplication history grows with the feed, so it is kept in a table rather than in stream state.
    A duplicate has the same timestamp as its original, so only that month's partition is checked.
    """
    store = Store(spark, output)
    count_columns = ("received_rows", "distinct_rows", "malformed_rows", "late_rows")
    sent_month = date_to_month_index("sent_on")
    partition_expr = format_month_index(sent_month)

    def sum_daily_counts(daily_counts_df: DataFrame) -> DataFrame:
        return daily_counts_df.groupBy("sent_on").agg(*sum_columns(*count_columns))

    def count_arrivals(release: Release, batch_df: DataFrame) -> None:
        partitions = get_partition_names(batch_df, partition_expr)
        release.create(SEEN_TABLE, batch_df.select("report").schema)
        seen_df = release.read(SEEN_TABLE, partitions).withColumn(
            "is_new", F.lit(False)
        )
        reports_df = materialize(
            batch_df.groupBy("sent_on", "report")
            .count()
            .join(seen_df, "report", "left")
            .fillna(True)
        )
        is_new = F.col("is_new")
        has_valid_month = is_valid_month("report.competencia").eqNullSafe(True)
        is_late = sent_month > month_index("report.competencia") + 1
        daily_counts_df = reports_df.groupBy("sent_on").agg(
            F.sum("count").alias("received_rows"),
            F.count_if(is_new).alias("distinct_rows"),
            F.count_if(is_new & ~has_valid_month).alias("malformed_rows"),
            F.count_if(is_new & has_valid_month & is_late).alias("late_rows"),
        )
        new_reports_df = reports_df.filter(is_new).select(
            "report", partition_expr.alias(PARTITION_COLUMN)
        )
        writes = [
            partial(
                release.merge,
                ARRIVALS_TABLE,
                daily_counts_df,
                partition_expr,
                sum_daily_counts,
            ),
            partial(
                release.append,
                SEEN_TABLE,
                new_reports_df.hint("rebalance", PARTITION_COLUMN),
                partitions,
            ),
        ]
        run_concurrently(spark, writes)

    stream_df = (
        stream_registry(spark, source, BEDS)
        .filter("dt_atualizacao IS NOT NULL")
        .select(
            to_utc_date("dt_atualizacao").alias("sent_on"),
            F.struct(*BED_COLUMNS).alias("report"),
        )
    )
    run_incremental_stream(store, ARRIVALS_TABLE, stream_df, count_arrivals)
    return store.read(ARRIVALS_TABLE)


def stream_bed_drop_alerts(
    spark: SparkSession, source: str, output: str | None = None, drop_percent: int = 20
) -> DataFrame:
    """Alert when a facility's SUS beds fall by at least ``drop_percent`` month over month.

    Each report is aggregated twice in the stream state: for its own month, and as the following
    month's baseline. A late report therefore updates both affected comparisons, and their alerts
    are created, updated or retracted. Returns the currently active alerts.
    """
    store = Store(spark, output)
    total_columns = ("previous_leitos_sus", "leitos_sus")
    beds_lost = F.expr("previous_leitos_sus - leitos_sus")

    def get_active_alerts(comparisons_df: DataFrame) -> DataFrame:
        # Totals never decrease, so the maximum is the latest value.
        return (
            comparisons_df.groupBy("co_unidade", "competencia")
            .agg(*(F.max(column).alias(column) for column in total_columns))
            .withColumn("beds_lost", beds_lost)
            .filter("previous_leitos_sus > 0")
            .filter(100 * beds_lost >= drop_percent * F.col("previous_leitos_sus"))
        )

    def merge_alerts(release: Release, updates_df: DataFrame) -> None:
        comparisons_df = (
            updates_df.dropna(subset=total_columns)
            .withColumns(
                {"competencia": format_month_index("month"), "beds_lost": beds_lost}
            )
            .drop("month")
        )
        release.merge(
            ALERTS_TABLE, comparisons_df, F.col("competencia"), get_active_alerts
        )

    monthly_totals_df = (
        stream_registry(spark, source, BEDS)
        .filter(has_valid_facility_month())
        .withColumns(
            {"own": month_index("competencia"), "beds": F.expr("greatest(qt_sus, 0)")}
        )
        .selectExpr(
            "co_unidade",
            f"stack(2, own, NULL, beds, own + 1, beds, NULL) AS (month, {', '.join(total_columns)})",
        )
        .groupBy("co_unidade", "month")
        .agg(*sum_columns(*total_columns))
    )
    run_incremental_stream(
        store, ALERTS_TABLE, monthly_totals_df, merge_alerts, "update"
    )
    return store.read(ALERTS_TABLE)

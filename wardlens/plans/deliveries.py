"""Jobs that merge successive source deliveries into stored tables.

Each merge keeps the highest-ordered row per key, so replaying, reordering or rebatching deliveries
gives the same result. Each merge is one atomic release, so an interrupted job leaves either the
old table or the new one.
"""

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.constraints import Constraints
from wardlens.functions.keys import surrogate_key
from wardlens.functions.months import (
    is_valid_month,
    date_to_month_index,
    format_month_index,
    to_utc_date,
)
from wardlens.operators.beds import BED_KEY, corrected_counts
from wardlens.operators.facilities import is_updated_before, get_latest_versions
from wardlens.operators.upserts import KeyedTable
from wardlens.plans.study import Study
from wardlens.sources.schemas import BED_COLUMNS, FACILITY_COLUMNS
from wardlens.sources.scratch import materialize, run_concurrently
from wardlens.sources.store import PARTITION_COLUMN, Release, Store

BED_TABLE = "bed_counts"
REJECTED_BED_TABLE = "rejected_bed_rows"

UNDATED = "undated"


def _get_latest_facilities(versions: DataFrame) -> DataFrame:
    latest = get_latest_versions(
        versions,
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
    facility_id = surrogate_key("facilities", "co_unidade").alias("id")
    return latest.select(
        facility_id, *FACILITY_COLUMNS, "first_delivery", "last_delivery"
    )


# The latest version of each facility, with the first and last delivery numbers it appeared in.
FACILITY_TABLE = KeyedTable("facilities", ["co_unidade"], _get_latest_facilities)


def merge_facility_delivery(store: Store, delivery: DataFrame, number: int) -> None:
    """Upsert registry rows into the facility table, writing only new or changed facilities."""
    delivery_columns = dict.fromkeys(("first_delivery", "last_delivery"), F.lit(number))
    changes = _get_latest_facilities(delivery.withColumns(delivery_columns))
    with store.release() as release:
        if FACILITY_TABLE.name in release:
            changes = materialize(changes)
            existing = materialize(FACILITY_TABLE.read(release, among=changes))
            changes = _get_latest_facilities(existing.unionByName(changes)).subtract(
                existing
            )
        FACILITY_TABLE.add(release, changes)


def upsert_facilities(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: str = "2024-04-01",
) -> DataFrame:
    """Load the registry rows updated before the UTC ``cutoff`` date, then upsert the rest.

    Returns one row per facility. Its ``outcome`` is the effect of the second delivery:
    ``inserted``, ``updated`` or ``kept``. Rows with a null timestamp belong to the first delivery.
    """
    registry = Study(spark, source).registry
    store = Store(spark, output)
    merge_facility_delivery(store, registry.filter(is_updated_before(cutoff)), 1)
    merge_facility_delivery(store, registry.filter(~is_updated_before(cutoff)), 2)
    return FACILITY_TABLE.read(store.latest()).selectExpr(
        "id",
        *FACILITY_COLUMNS,
        """CASE
            WHEN first_delivery = 2 THEN 'inserted'
            WHEN last_delivery = 2 THEN 'updated'
            ELSE 'kept'
        END AS outcome""",
    )


def merge_bed_deliveries(
    release: Release, beds: DataFrame, deliveries: list[str]
) -> None:
    """Merge complete deliveries into the stored bed counts and quarantine invalid rows.

    ``beds`` must hold every row of the given ``deliveries``. Only the reporting months present in
    those rows are rewritten.
    """
    invalid_month_reason = F.when(
        ~is_valid_month("competencia"), "competencia is malformed"
    )
    validated = beds.withColumn(
        "reason",
        F.coalesce(
            F.expr(Constraints(required=BED_KEY).breach()), invalid_month_reason
        ),
    )
    accepted = validated.filter("reason IS NULL").select(*BED_COLUMNS)
    rejected = validated.filter("reason IS NOT NULL").withColumn(
        PARTITION_COLUMN, F.col("delivery")
    )
    writes = [
        partial(
            release.merge, BED_TABLE, accepted, F.col("competencia"), corrected_counts
        ),
        partial(
            release.replace,
            REJECTED_BED_TABLE,
            rejected.hint("rebalance", PARTITION_COLUMN),
            deliveries,
        ),
    ]
    run_concurrently(release.spark, writes)


def merge_bed_corrections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    deliveries_per_release: int = 12,
) -> DataFrame:
    """Merge the monthly bed deliveries into a table in which corrections replace earlier counts.

    A delivery is the set of rows sent in one UTC month. Its fingerprint is published with each
    merge, so a rerun processes only deliveries that are new, changed or left by an interrupted run.
    Returns the latest count per facility, reporting month and bed type.
    """
    raw_beds = Study(spark, source).beds
    store = Store(spark, output)
    delivery_month = format_month_index(
        date_to_month_index(to_utc_date("dt_atualizacao"))
    )
    beds = raw_beds.withColumn("delivery", F.coalesce(delivery_month, F.lit(UNDATED)))
    checksum = F.sum(F.hash(*BED_COLUMNS).cast("decimal(20,0)"))
    deliveries = beds.groupBy(F.col("delivery").alias("name")).agg(
        F.concat_ws(":", F.count("*"), checksum).alias("fingerprint"),
        F.unix_micros(F.min("dt_atualizacao")).alias("first"),
        F.unix_micros(F.max("dt_atualizacao")).alias("last"),
    )

    stored_fingerprints = store.latest().notes.get(BED_TABLE, {})
    pending = sorted(
        d
        for d in deliveries.collect()
        if d.fingerprint != stored_fingerprints.get(d.name)
    )
    if BED_TABLE not in store.latest():
        with store.release() as release:
            release.create(BED_TABLE, raw_beds.schema, lookup_key="co_unidade")
    for start in range(0, len(pending), deliveries_per_release):
        batch = pending[start : start + deliveries_per_release]
        with store.release() as release:
            merge_bed_deliveries(
                release,
                beds.filter(_build_delivery_filter(batch)),
                [d.name for d in batch],
            )
            release.notes.setdefault(BED_TABLE, {}).update(
                {d.name: d.fingerprint for d in batch}
            )
    return store.read(BED_TABLE)


def _build_delivery_filter(deliveries: list[Row]) -> Column:
    """Build a timestamp range filter for the deliveries, which lets the scan skip files."""
    updated_at = F.col("dt_atualizacao")
    predicates = [
        (
            updated_at.isNull()
            if delivery.name == UNDATED
            else updated_at.between(
                *(F.timestamp_micros(F.lit(t)) for t in (delivery.first, delivery.last))
            )
        )
        for delivery in deliveries
    ]
    return reduce(operator.or_, predicates)

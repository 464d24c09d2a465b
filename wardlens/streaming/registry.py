"""Streaming jobs over registry updates. The rules and the gazetteer are read once per run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.measures import sum_columns
from wardlens.operators.facilities import (
    VERSION_RANKING,
    flag_official_names,
    join_neighbourhoods,
    standardize,
)
from wardlens.operators.relational import get_top_row_per_key, union_all
from wardlens.operators.rules import apply_rulebook, annotate_registry
from wardlens.operators.upserts import KeyedTable
from wardlens.plans.study import Study
from wardlens.sources.registry import stream_registry
from wardlens.sources.schemas import FACILITIES, FACILITY_COLUMNS
from wardlens.sources.scratch import materialize, run_concurrently
from wardlens.sources.store import Release, Store
from wardlens.streaming.sink import run_incremental_stream

ROUTE_TABLES = {
    route: f"{route}_registry_rows" for route in ("accepted", "deleted", "quarantined")
}

_GROUP_KEY = ["municipio", "regiao_nome", "tipo_prestador"]


def _get_latest_membership(versions: DataFrame) -> DataFrame:
    return get_top_row_per_key(
        versions, ["co_unidade"], ["version", "batch", *_GROUP_KEY, "atende_sus"]
    )


def _sum_count_deltas(differences: DataFrame) -> DataFrame:
    totals_df = differences.groupBy(*_GROUP_KEY).agg(
        *sum_columns("facilities", "sus_facilities")
    )
    return totals_df.filter("facilities != 0 OR sus_facilities != 0")


MEMBERSHIP_TABLE = KeyedTable("facility_groups", ["co_unidade"], _get_latest_membership)
COUNTS_TABLE = KeyedTable("live_region_provider_counts", _GROUP_KEY, _sum_count_deltas)


def stream_clean_registry(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean registry rows as they arrive, and route them to one of three tables.

    A row is ``deleted`` by a rule, ``accepted`` if its cleaned neighbourhood name is official, or
    else ``quarantined``. Returns all rows so far, with their original and cleaned names and route.
    """
    study = Study(spark, source)
    store = Store(spark, output)

    def write_routes(release: Release, batch_df: DataFrame) -> None:
        writes = [
            partial(release.append, table, batch_df.filter(F.col("route") == route))
            for route, table in ROUTE_TABLES.items()
        ]
        run_concurrently(spark, writes)

    annotated_df = annotate_registry(
        stream_registry(spark, source, FACILITIES), study.rulebook
    )
    routed_df = (
        flag_official_names(annotated_df, study.neighbourhoods, "clean_name")
        .withColumnsRenamed(
            {"no_bairro": "no_bairro_original", "clean_name": "no_bairro"}
        )
        .selectExpr(
            *FACILITY_COLUMNS,
            "no_bairro_original",
            "if(deleted, 'deleted', if(is_official, 'accepted', 'quarantined')) AS route",
        )
    )
    run_incremental_stream(store, "clean_registry", routed_df, write_routes)
    snapshot = store.latest()
    return union_all(snapshot.read(table) for table in ROUTE_TABLES.values()).select(
        "co_unidade", "dt_atualizacao", "no_bairro_original", "no_bairro", "route"
    )


def stream_region_provider_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally maintain facility counts by region and provider type.

    A membership table holds each facility's latest version and group, so late-arriving older
    versions are ignored. A newer version emits deltas of -1 for the old group and +1 for the new
    one, and groups that net to zero are dropped. The number of rows written is therefore
    proportional to the number of facilities in the batch.
    """
    study = Study(spark, source)
    store = Store(spark, output)

    def to_count_deltas(membership_df: DataFrame, sign: int) -> DataFrame:
        delta_exprs = (
            f"{sign}L AS facilities",
            f"if(atende_sus, {sign}L, 0L) AS sus_facilities",
        )
        return membership_df.dropna(subset=_GROUP_KEY).selectExpr(
            *_GROUP_KEY, *delta_exprs
        )

    def upsert_membership_and_counts(release: Release, batch_df: DataFrame) -> None:
        batch_id = F.lit(release.notes[COUNTS_TABLE.name]).cast("long")
        incoming_df = _get_latest_membership(batch_df.withColumn("batch", batch_id))
        release.create(MEMBERSHIP_TABLE.name, incoming_df.schema)
        previous_df = materialize(MEMBERSHIP_TABLE.read(release, among=batch_df))
        updated_df = materialize(
            _get_latest_membership(previous_df.unionByName(incoming_df))
        )
        deltas_df = _sum_count_deltas(
            to_count_deltas(updated_df, 1).unionByName(to_count_deltas(previous_df, -1))
        )
        upserts = ((MEMBERSHIP_TABLE, updated_df), (COUNTS_TABLE, deltas_df))
        run_concurrently(
            spark, [partial(table.add, release, df) for table, df in upserts]
        )

    stream_df = stream_registry(spark, source, FACILITIES).filter(
        "co_unidade IS NOT NULL"
    )
    cleaned_df = apply_rulebook(stream_df, study.rulebook)
    versioned_df = cleaned_df.withColumn("version", F.struct(*VERSION_RANKING))
    enriched_df = join_neighbourhoods(standardize(versioned_df), study.neighbourhoods)
    membership_df = enriched_df.select(
        "co_unidade", "version", *_GROUP_KEY, "atende_sus"
    )
    run_incremental_stream(
        store, COUNTS_TABLE.name, membership_df, upsert_membership_and_counts
    )
    return COUNTS_TABLE.read(store.latest())

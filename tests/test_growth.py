"""Scalability tests: broadcast, shuffle and write volumes stay proportional to the input size."""

import cProfile
import pstats
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests import support
from wardlens.operators import auction, checks, facts, nearest, proximity
from wardlens.plans import cleansing, history, warehouse
from wardlens.plans.study import Study
from wardlens.sources import lookups, star, store
from wardlens.sources.scratch import materialize


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""
    df.collect()

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        child_records = sum(
            count_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )
        if node_type != "ShuffleExchangeExec":
            return child_records
        return child_records + node.metrics().apply("shuffleRecordsWritten").value()

    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def write_plans(monkeypatch, configure) -> dict[str, str]:
    """Capture the physical plan of each subsequent Parquet write, keyed by output path."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_alias_suggestions_do_not_broadcast_trigrams_or_names(spark, source):
    source_dir = source(
        facilities=[support.facility_row(1, "CNTRO")],
        gazetteer=[support.neighbourhood_row(1)],
    )
    suggestions_df = cleansing.suggest_alias_rules(spark, source_dir)
    broadcast_joins = [
        line
        for line in get_executed_plan(suggestions_df).splitlines()
        if "BroadcastHashJoin" in line
    ]
    assert not any("gram#" in line or "official#" in line for line in broadcast_joins)
    assert support.collect_sorted_rows(
        suggestions_df, "bairro_nome", "edit_distance"
    ) == [("Centro", 1)]


def test_auction_python_call_count_does_not_scale_with_oversubscribed_towns():
    def count_python_calls(num_towns: int) -> int:
        town, home, hospital = np.indices((num_towns, 3, 2)).reshape(3, -1)
        id_columns = {
            "home": 3 * town + home,
            "hospital": 2 * town + hospital,
            "before": town,
        }
        value_columns = {
            "km": 1.0 + home * hospital,
            "room": 100 + hospital,
            "taken": 0 * town,
        }
        initial_state = {"level": 0.0, "elsewhere": np.inf, "waiting": 90}
        home_states = pa.Table.from_pylist(
            [{"home": i, **initial_state} for i in range(3 * num_towns)]
        )
        with cProfile.Profile() as profile:
            assignments = auction.settle_tile(
                0.1, 20, pa.table(id_columns | value_columns), home_states
            )
        assert assignments["taken"].to_numpy().sum() == 201 * num_towns
        return pstats.Stats(profile).total_calls

    assert count_python_calls(1) * 1.5 > count_python_calls(100)


@pytest.mark.parametrize("pages_per_broadcast", [3, 1_000])
def test_delete_does_not_shuffle_retained_rows(
    spark, output, monkeypatch, write_plans, pages_per_broadcast
):
    monkeypatch.setattr(store, "PAGES_PER_BROADCAST", pages_per_broadcast)
    table_store = store.Store(spark, output)
    df = spark.range(20_000, numPartitions=2)
    table_store.publish(
        "a", df.withColumn(store.PARTITION_COLUMN, F.expr("string(id % 2)")), ["0", "1"]
    )
    with table_store.release() as release:
        to_delete_df = release.read("a", located=True).filter("id % 7 = 0")
        assert (
            release.remove("a", to_delete_df) == ["0", "1"]
            and release.added("a") is None
        )
    for partition in (0, 1):
        expected = [(i,) for i in range(partition, 20_000, 2) if i % 7]
        assert (
            support.collect_sorted_rows(table_store.read("a", [str(partition)]))
            == expected
        )
    store_plans = [
        plan for path, plan in write_plans.items() if path.startswith(table_store.uri)
    ]
    assert len(store_plans) > 1 and not any(
        "hashpartitioning" in plan for plan in store_plans
    )


def test_per_month_nearest_search_runs_only_for_months_without_nearby_beds(
    spark, source, monkeypatch
):
    """Six hospitals lie on a line. Only the farthest has beds in February; none does in April."""
    beds = [
        support.bed_row(i, 5, 5, month)
        for i in range(6)
        for month in ("2024/01", "2024/03")
    ]
    source_dir = source(
        gazetteer=[
            support.neighbourhood_row(i, f"B{i}", at=(10, 20 + i / 1000))
            for i in range(3)
        ],
        facilities=[
            support.facility_row(i, "B0", at=(10 + i / 100, 20)) for i in range(6)
        ],
        beds=[
            *beds,
            support.bed_row(5, 5, 5, "2024/02"),
            support.bed_row(5, 5, 0, "2024/04"),
        ],
    )
    origin_counts = []

    def spy_nearest(origins_df: DataFrame, *args, **kwargs) -> DataFrame:
        origin_counts.append(origins_df.count())
        return nearest.nearest(origins_df, *args, **kwargs)

    monkeypatch.setattr(history, "nearest", spy_nearest)
    monthly_access_df = history.monitor_region_access(spark, source_dir)
    support.assert_matches_reference_sql(
        monthly_access_df, "monitor_region_access", source_dir
    )
    assert origin_counts == [3 * 2]


def test_filter_by_large_key_set_shuffles_few_unmatched_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100_000).selectExpr("string(id) AS code")
    matched_df = lookups.Keys(df.filter("code LIKE '%00'")).pick(df, "code")
    assert count_shuffled_rows(matched_df) < 4_000
    assert sorted(int(code) for (code,) in matched_df.collect()) == list(
        range(100, 100_000, 100)
    )


@pytest.fixture
def compared_keys(monkeypatch) -> list[int]:
    """Capture the number of distinct keys that each subsequent check compares by full value."""
    counts = []
    original_check = checks._require_no_problem

    def spy_check(key_records_df: DataFrame) -> list:
        counts.append(key_records_df.select("text").dropna().distinct().count())
        return original_check(key_records_df)

    monkeypatch.setattr(checks, "_require_no_problem", spy_check)
    return counts


def make_fact_rows(spark, start: int, end: int) -> DataFrame:
    foreign_key_exprs = (
        "'0' AS id_estabelecimento_capacidade",
        "string(NULL) AS id_habilitacao",
    )
    return spark.range(start, end).selectExpr("string(id) AS id", *foreign_key_exprs)


def test_new_fact_ids_are_compared_by_value_only_on_hash_collision(
    spark, monkeypatch, compared_keys
):
    fact = star.FACT_ACCREDITATIONS
    existing_tables = {
        star.FACT_CAPACITY: spark.sql("SELECT '0' AS id"),
        fact: make_fact_rows(spark, 50, 90),
    }
    checks.require_incremental_integrity(
        {fact: make_fact_rows(spark, 0, 50)}, existing_tables, {}
    )
    monkeypatch.setattr(checks, "_key_hash", lambda: F.length("text").alias("key"))
    checks.require_incremental_integrity(
        {fact: make_fact_rows(spark, 0, 50)}, existing_tables, {}
    )
    assert compared_keys == [1, 90]


def test_capacity_shuffle_volume_does_not_scale_with_month_count(spark, source):
    facilities = [support.facility_row(i) for i in range(100)]
    study = Study(
        spark, source(facilities=facilities, gazetteer=[support.neighbourhood_row(1)])
    )
    study.cleaned = study.registry
    members = {
        t: materialize(study.dimension(t).members) for t in facts.MATCHED_DIMENSIONS
    }
    months = [f"2024/{month:02d}" for month in range(1, 13)]
    one_month_df, all_months_df = (
        facts.fact_capacity(study.registry, study.beds, members, months[:num_months])
        for num_months in (1, 12)
    )
    assert count_shuffled_rows(all_months_df) < 1.5 * count_shuffled_rows(one_month_df)
    assert len(all_months_df.collect()) == 1_200


def test_foreign_key_check_deduplicates_only_months_with_identical_keys(spark):
    overrides = {
        "id_tempo": "string(id DIV 4)",
        "id_localidade": "if(id = 5, 'absent', string(id % 4))",
    }
    key_exprs = [
        f"{overrides.get(key, 'string(id % 4)')} AS {key}"
        for key in star.FACT_CAPACITY.parents
    ]
    flagged_df = checks.mark_duplicate_months(
        spark.range(16).selectExpr("string(id) AS id", *key_exprs)
    )
    assert flagged_df.filter("is_repeat").count() == 8
    members_df = spark.range(4).selectExpr("string(id) AS id")
    existing_tables = dict.fromkeys(star.FACT_CAPACITY.parents.values(), members_df)
    with pytest.raises(
        checks.IntegrityError, match="^dim_localidades: id is referred to but abs"
    ):
        checks.require_incremental_integrity(
            {star.FACT_CAPACITY: flagged_df}, existing_tables, {}
        )


def test_detail_fact_expansion_shuffles_only_links_with_many_copies(spark):
    links_df = make_fact_rows(spark, 0, 500).withColumns(
        {"id_habilitacao": F.col("id"), "copies": F.expr("if(id = '7', 300L, 2L)")}
    )
    fact_df = facts.build_detail_fact(star.FACT_ACCREDITATIONS, links_df)
    assert count_shuffled_rows(fact_df) == 1
    ids = [row.id for row in fact_df.collect()]
    assert len(ids) == len(set(ids)) == 499 * 2 + 300


def make_point_grid(
    spark, points_per_side: int, span_degrees: float, id_column: str
) -> DataFrame:
    grid_df = spark.range(points_per_side * points_per_side).selectExpr(
        f"id AS {id_column}",
        f"CAST(10 + id DIV {points_per_side} * {span_degrees / points_per_side} AS decimal(18, 14)) AS latitude",
        f"CAST(20 + id % {points_per_side} * {span_degrees / points_per_side} AS decimal(18, 14)) AS longitude",
    )
    return materialize(proximity.with_point(grid_df).select(id_column, "point"))


def test_nearest_search_shuffles_few_blocks_per_origin(spark):
    nearest_df = nearest.nearest(
        make_point_grid(spark, 20, 1, "id"), make_point_grid(spark, 32, 1, "target")
    )
    assert (
        count_shuffled_rows(nearest_df) < 400 * nearest.BLOCK_SIZE / 2
        and len(nearest_df.collect()) == 400
    )


def test_sum_within_distance_does_not_broadcast_origins_or_shuffle_pairs(
    spark, monkeypatch
):
    origins_df = make_point_grid(spark, 20, 0.05, "id")
    targets_df = make_point_grid(spark, 32, 0.05, "weight")
    totals_df = proximity.sum_within_distance(origins_df, targets_df, 2.0, ["weight"])
    assert count_shuffled_rows(
        totals_df
    ) <= 16 * 400 + 2 * 1_024 and "Broadcast" not in get_executed_plan(totals_df)
    expected_df = (
        proximity.join_within_distance(origins_df, targets_df, 2.0)
        .groupBy("id")
        .sum("weight")
    )
    monkeypatch.setattr(proximity, "TARGETS_PER_BOX", 2)
    chunked_df = proximity.sum_within_distance(origins_df, targets_df, 2.0, ["weight"])
    assert (
        support.collect_sorted_rows(totals_df)
        == support.collect_sorted_rows(chunked_df)
        == support.collect_sorted_rows(expected_df)
    )


def test_full_integrity_check_counts_detail_ids_without_comparing_by_value(
    spark, compared_keys
):
    def make_single_row_df(table: star.Table) -> DataFrame:
        return spark.range(1).select(
            *(F.lit("0").alias(name) for name in table.schema.names)
        )

    fact = star.FACT_ACCREDITATIONS
    fact_df = make_fact_rows(spark, 0, 50)
    tables = {
        t: make_single_row_df(t)
        for t in (star.FACT_CAPACITY, *star.FACT_CAPACITY.parents.values())
    }
    assert checks.require_integrity(tables | {fact: fact_df})[fact] == (50, 50, 0)
    assert compared_keys == [1]
    with pytest.raises(checks.IntegrityError, match="habilitacoes: id is repeated .2"):
        checks.require_integrity(
            tables | {fact: fact_df.union(make_fact_rows(spark, 0, 2))}
        )


def test_stored_md5_keys_compress_below_their_hex_length(spark, output):
    table = star.FACT_ACCREDITATIONS
    with store.Store(spark, output).release() as release:
        star.create_warehouse(release)
        fact_df = make_fact_rows(spark, 0, 50_000).withColumn("id", F.md5("id"))
        release.append(table.name, fact_df.coalesce(1))
    assert (
        sum(file.stat().st_size for file in Path(output).rglob("*.parquet"))
        < 50_000 * 24
    )


def test_capacity_load_cleans_registry_once(spark, source, write_plans):
    source_dir = source(
        facilities=[support.facility_row(1)], gazetteer=[support.neighbourhood_row(1)]
    )
    assert warehouse.load_fact_capacity(spark, source_dir).count() == 1
    assert (
        sum(plan.count("/estabelecimentos.parquet") for plan in write_plans.values())
        == 1
    )

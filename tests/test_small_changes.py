"""Change detection, incremental integrity checks and key lookups stay cheap on large tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support import bed_row, code, facility_row, collect_sorted_rows
from wardlens.operators.checks import (
    IntegrityError,
    build_incremental_key_records,
    require_incremental_integrity,
)
from wardlens.operators.relational import union_all
from wardlens.plans import beds, deliveries, warehouse
from wardlens.plans.study import Study
from wardlens.sources import lookups, schemas, star
from wardlens.sources.registry import list_files
from wardlens.sources.scratch import materialize
from wardlens.sources.store import Store

KINDS = star.DIM_ACCREDITATIONS
HELD = star.FACT_ACCREDITATIONS
STORED_ROW_COUNT = 60_000


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run the query and count the table's rows in the row groups and pages that it scans."""
    df.collect()

    def count_in_subtree(node) -> int:
        class_name = node.getClass().getSimpleName()
        if class_name == "FileSourceScanExec":
            is_target_table = (
                f"/{table_name}/"
                in node.relation().location().rootPaths().head().toString()
            )
            return node.metrics().apply("numOutputRows").value() * is_target_table
        if class_name == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if class_name.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        return sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def many_files(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )


def test_fingerprint_detects_added_removed_and_modified_files_without_reading_them(
    spark, source
):
    folder = source()
    table_path = Path(folder) / f"{schemas.RULES}.parquet"
    (table_path / "day=1").mkdir()
    # The file's contents are not valid Parquet, so a scan that opened it would fail.
    extra_file = table_path / "day=1" / "extra.parquet"
    fingerprints = []
    changes = [
        lambda: None,
        lambda: (extra_file.write_bytes(b"12"), os.utime(extra_file, (5, 5))),
        lambda: (extra_file.write_bytes(b"123"), os.utime(extra_file, (5, 5))),
        lambda: os.utime(extra_file, (6, 6)),
        extra_file.unlink,
    ]
    for apply_change in changes:
        apply_change()
        study = Study(spark, folder)
        fingerprints.append(
            (study.fingerprint(schemas.RULES), study.fingerprint(schemas.BEDS))
        )
    assert (
        len(set(fingerprints)) == 4
        and fingerprints[0] == fingerprints[-1]
        and len({beds_fingerprint for _, beds_fingerprint in fingerprints}) == 1
    )
    plan = list_files(spark, folder, schemas.RULES)._jdf.queryExecution().executedPlan()
    assert "content" not in plan.toString()


def make_dimension_rows(spark, start: int, end: int) -> DataFrame:
    return spark.range(start, end).selectExpr(
        "md5(string(id)) AS id", "'1' AS codigo", "'UTI' AS descricao", "true AS ativo"
    )


def held(spark, fact_id: int, accreditation_id: int) -> DataFrame:
    foreign_keys = f"'c' AS id_estabelecimento_capacidade, md5('{accreditation_id}') AS id_habilitacao"
    return spark.sql(f"SELECT '{fact_id}' AS id, {foreign_keys}")


@pytest.fixture(scope="module")
def kept(spark) -> dict:
    capacity_df = spark.sql("SELECT 'c' AS id")
    dimension_df = materialize(make_dimension_rows(spark, 0, STORED_ROW_COUNT))
    return {
        KINDS: dimension_df,
        star.FACT_CAPACITY: capacity_df,
        HELD: held(spark, 1, -1),
    }


def test_incremental_check_shuffles_only_changed_keys(spark, kept, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    added = {
        KINDS: make_dimension_rows(spark, STORED_ROW_COUNT, STORED_ROW_COUNT + 2),
        HELD: held(spark, 2, 77),
    }
    changed_keys_df, stored_keys_df = build_incremental_key_records(added, kept, {})
    assert union_all([changed_keys_df, stored_keys_df]).dropna().count() == 2 + 3 + 2
    assert (
        "hashpartitioning"
        not in stored_keys_df._jdf.queryExecution().executedPlan().toString()
    )
    require_incremental_integrity(added, kept, {})


def test_incremental_check_rejects_duplicate_and_orphan_keys(spark, kept):
    referenced_rows = {KINDS: make_dimension_rows(spark, -1, 0)}
    cases = [
        (
            {
                KINDS: make_dimension_rows(
                    spark, STORED_ROW_COUNT - 1, STORED_ROW_COUNT + 1
                )
            },
            {},
            "dim_habilitacoes: id is repeated .1",
        ),
        (
            {HELD: held(spark, 1, 77)},
            {},
            "estabelecimentos_habilitacoes: id is repeated .1",
        ),
        (
            {HELD: held(spark, 2, STORED_ROW_COUNT)},
            {},
            "dim_habilitacoes: id is referred to but absent",
        ),
        ({}, referenced_rows, "dim_habilitacoes: id is referred to but absent"),
    ]
    for added, removed, error_pattern in cases:
        with pytest.raises(IntegrityError, match=error_pattern):
            require_incremental_integrity(added, kept, removed)
    require_incremental_integrity(referenced_rows, kept, referenced_rows)


def test_bed_lookup_reads_one_row_group_and_reflects_source_changes(
    spark, source, output, many_files
):
    folder = source(beds=[bed_row(i % 20_000, i) for i in range(STORED_ROW_COUNT)])
    result_df = beds.lookup_bed_rows(spark, folder, code(9_999), output=output)
    assert (
        0
        < count_scanned_rows(result_df, beds.BEDS_BY_FACILITY_TABLE)
        <= STORED_ROW_COUNT / 10
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        beds.lookup_bed_rows(spark, folder, code(9_999))
    )
    source(beds=[bed_row(9_999, 1)])
    assert beds.lookup_bed_rows(spark, folder, code(9_999), output=output).count() == 4


def test_small_delivery_scans_a_fraction_of_stored_facilities(
    spark, source, output, tmp_path, many_files
):
    folder = source(facilities=[facility_row(i) for i in range(STORED_ROW_COUNT)])
    store = Store(spark, output)
    registry_df = Study(spark, folder).registry
    table = deliveries.FACILITY_TABLE
    delivery_df = registry_df.filter(f"co_unidade IN ('{code(7)}', '{code(31_000)}')")
    delivery_df.write.parquet(str(tmp_path / "small" / f"{schemas.FACILITIES}.parquet"))
    Study(spark, folder).rules.write.parquet(
        str(tmp_path / "small" / f"{schemas.RULES}.parquet")
    )

    deliveries.merge_facility_delivery(store, registry_df, 1)
    assert (
        0
        < count_scanned_rows(table.read(store.latest(), among=delivery_df), table.name)
        <= STORED_ROW_COUNT / 6
    )
    warehouse.load_dim_facilities(spark, folder, output)
    matched_df = warehouse.match_loaded_facilities(
        spark, str(tmp_path / "small"), output
    )
    assert (
        0
        < count_scanned_rows(matched_df, star.DIM_FACILITIES.name)
        <= STORED_ROW_COUNT / 6
    )
    assert matched_df.count() == 2


@pytest.mark.parametrize("count", [0, 30, lookups.MAX_IN_LIST_KEYS + 1])
def test_key_filter_selects_same_rows_with_in_list_or_join(spark, count):
    df = spark.range(2_000).selectExpr("id", "string(nullif(id % 999, 0)) AS c")
    filtered_df = lookups.Keys(df.filter(f"id <= {count}").select("c")).pick(df, "c")
    assert collect_sorted_rows(filtered_df, "id") == [
        (i,) for i in range(2_000) if 0 < i % 999 <= count
    ]

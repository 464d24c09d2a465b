"""Tests that pre-publish integrity checks minimise scans of new rows and detect every violation."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from tests.test_small_changes import count_scanned_rows
from wardlens.operators import checks
from wardlens.sources import star
from wardlens.sources.store import PARTITION_COLUMN, Store

CAPACITY = star.FACT_CAPACITY
HELD = star.FACT_ACCREDITATIONS
MONTHS, MEMBERS = 14, 20


def capacity_rows(spark, **overrides: str) -> DataFrame:
    """Build capacity fact rows in which every month references the same dimension members.

    ``overrides`` replaces columns with SQL expressions, in which ``id`` is the row number.
    """
    columns = dict.fromkeys(CAPACITY.parents, f"id % {MEMBERS}")
    columns |= {
        "id": "id",
        "id_tempo": f"id DIV {MEMBERS}",
        PARTITION_COLUMN: f"id DIV {MEMBERS}",
    } | overrides
    df = spark.range(MONTHS * MEMBERS, numPartitions=1)
    return df.selectExpr(
        *(f"string({expr}) AS {name}" for name, expr in columns.items())
    )


def publish_capacity(spark, output: str, **overrides: str) -> DataFrame:
    partitions = [str(month) for month in range(MONTHS)]
    return Store(spark, output).publish(
        CAPACITY.name, capacity_rows(spark, **overrides), partitions
    )


@pytest.fixture
def members(spark) -> dict:
    ids_df = spark.range(MEMBERS, numPartitions=1).selectExpr("string(id) AS id")
    return dict.fromkeys(CAPACITY.parents.values(), ids_df)


def test_foreign_keys_of_duplicate_months_are_read_from_one_month(
    spark, output, members
):
    added = {CAPACITY: checks.mark_duplicate_months(publish_capacity(spark, output))}
    assert (
        count_scanned_rows(checks._build_key_records(added, [CAPACITY]), CAPACITY.name)
        == MEMBERS
    )
    for parent in members:
        (foreign_keys_df,) = checks._foreign_key_records(added, parent)
        assert count_scanned_rows(foreign_keys_df, CAPACITY.name) == MEMBERS
    checks.require_incremental_integrity(added, members, {})


@pytest.mark.parametrize(
    ("planted", "problem"),
    [
        ({"id": "nullif(id, 45)"}, f"{CAPACITY.name}: id is missing (1)"),
        ({"id": f"id % {MEMBERS}"}, f"{CAPACITY.name}: id is repeated ({MEMBERS})"),
        (
            {"id_localidade": f"nullif(id % {MEMBERS}, 3)"},
            f"{CAPACITY.name}: id_localidade is missing ({MONTHS})",
        ),
        (
            {"id_tempo": f"nullif(id DIV {MEMBERS}, 2)"},
            f"{CAPACITY.name}: id_tempo is missing ({MEMBERS})",
        ),
        (
            {"id_tempo": f"id DIV {MEMBERS} + {MEMBERS}"},
            f"dim_tempos: id is referred to but absent ({MONTHS})",
        ),
    ],
)
def test_counts_all_violations_in_duplicate_months(
    spark, output, members, planted, problem
):
    marked_df = checks.mark_duplicate_months(publish_capacity(spark, output, **planted))
    with pytest.raises(checks.IntegrityError) as exc_info:
        checks.require_incremental_integrity({CAPACITY: marked_df}, members, {})
    assert str(exc_info.value) == problem


def test_empty_months_pass_integrity_checks(spark, members):
    marked_df = checks.mark_duplicate_months(capacity_rows(spark).filter(F.lit(False)))
    checks.require_incremental_integrity({CAPACITY: marked_df}, members, {})


def test_added_rows_are_scanned_once_for_all_foreign_keys(
    spark, output, members, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    added = {CAPACITY: publish_capacity(spark, output)}
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    key_record_dfs = checks.build_incremental_key_records(
        added, members, {}, [CAPACITY]
    )
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in written_dfs + key_record_dfs
    ]
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert sum(f"/{CAPACITY.name}/" in scan for scan in scans) == 1


def make_fact_rows(spark, *keys: tuple[str | None, str | None]) -> DataFrame:
    df = spark.createDataFrame(list(keys), f"id string, {HELD.lookup_key} string")
    return df.withColumn("id_habilitacao", F.expr("string(NULL)"))


def test_incremental_check_counts_null_duplicate_and_orphaned_keys(spark, members):
    keys = [
        ("a", "0"),
        ("a", "0"),
        ("b", None),
        ("c", None),
        ("d", "lost"),
        ("e", "lost"),
    ]
    added = {
        CAPACITY: capacity_rows(spark),
        HELD: make_fact_rows(spark, *keys, (None, "1"), ("f", "1")),
    }
    with pytest.raises(checks.IntegrityError) as exc_info:
        checks.require_incremental_integrity(
            added, members | {HELD: make_fact_rows(spark, ("f", "1"))}, {}
        )
    assert str(exc_info.value).split("; ") == [
        f"{CAPACITY.name}: id is referred to but absent (1)",
        f"{HELD.name}: id is missing (1)",
        f"{HELD.name}: id is repeated (2)",
        f"{HELD.name}: {HELD.lookup_key} is missing (2)",
    ]


def test_deleting_a_referenced_row_fails_unless_it_is_reinserted(spark, members):
    capacity_df = capacity_rows(spark)
    retained = members | {HELD: make_fact_rows(spark, ("a", "0"))}
    checks.require_incremental_integrity(
        {CAPACITY: capacity_df}, retained, {CAPACITY: capacity_df}
    )
    with pytest.raises(
        checks.IntegrityError, match="capacidades: id is referred to but absent .1"
    ):
        checks.require_incremental_integrity(
            {CAPACITY: capacity_df.filter("id != '0'")},
            retained,
            {CAPACITY: capacity_df},
        )


@pytest.mark.parametrize(
    ("planted", "problem"),
    [
        ({"id_localidade": "'lost'"}, "dim_localidades: id is referred to but absent"),
        ({"id_tempo": "'lost'"}, "dim_tempos: id is referred to but absent"),
        ({"id": "nullif(id, 3)"}, "id is missing"),
    ],
)
def test_validated_month_does_not_mask_violations_in_new_month(
    spark, members, planted, problem
):
    validated_df = capacity_rows(spark).filter(f"{PARTITION_COLUMN} = '1'")
    new_df = capacity_rows(spark, **planted).filter(f"{PARTITION_COLUMN} = '0'")
    marked_df = checks.mark_duplicate_months(new_df, validated_df)
    with pytest.raises(checks.IntegrityError, match=problem):
        checks.require_incremental_integrity({CAPACITY: marked_df}, members, {})


@pytest.mark.parametrize(
    ("planted", "has_checked", "problem"),
    [
        ({"id": "nullif(id, 45)"}, False, "id is missing .1"),
        ({"id": "if(id = 45, 3, id)"}, True, "id is repeated .1"),
        (
            {"id_tempo": f"nullif(id DIV {MEMBERS}, 2)"},
            False,
            f"id_tempo is missing .{MEMBERS}",
        ),
        ({"id_tempo": f"id DIV {MEMBERS} + 7"}, True, "dim_tempos: .* absent .1"),
        (
            {"id_localidade": f"if(id = 45, -1, id % {MEMBERS})"},
            False,
            "localidades: .* absent .1",
        ),
        ({"id_localidade": "'lost'"}, False, "localidades: .* absent .1"),
        ({"id_localidade": "'lost'"}, True, "localidades: .* absent .1"),
    ],
)
def test_single_scan_of_full_months_detects_violations(
    spark, members, planted, has_checked, problem
):
    validated_df = (
        capacity_rows(spark).filter(f"{PARTITION_COLUMN} = '1'")
        if has_checked
        else None
    )
    marked_df = checks.mark_duplicate_months(
        capacity_rows(spark, **planted), validated_df, is_whole=True
    )
    with pytest.raises(checks.IntegrityError, match=problem):
        checks.require_incremental_integrity({CAPACITY: marked_df}, members, {})


def test_empty_full_months_pass_integrity_checks(spark, members):
    marked_df = checks.mark_duplicate_months(
        capacity_rows(spark).filter(F.lit(False)), is_whole=True
    )
    checks.require_incremental_integrity({CAPACITY: marked_df}, members, {})

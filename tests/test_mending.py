"""An incrementally updated month matches the reference SQL on new sources and reuses most files."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    accreditation,
    assert_same_rows,
    bed_row,
    deliver,
    connect_duckdb,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    service,
)
from wardlens.definitions import build_sql_statement
from wardlens.operators.changes import find_differing_keys
from wardlens.plans import warehouse
from wardlens.plans.study import Study
from wardlens.sources import schemas, star
from wardlens.sources.store import FILE_COLUMN, Store

FACILITY_IDS = range(200)
SOURCE_TABLES = {
    "facilities": [
        facility_row(facility_id, "Ilha" if facility_id == 7 else "Centro")
        for facility_id in FACILITY_IDS
    ],
    "gazetteer": [neighbourhood_row(1), neighbourhood_row(2, "Ilha")],
    "beds": [bed_row(1, 10, 4), bed_row(2, 5), bed_row(3, 7)],
    "services": [
        service(facility_id, service_code)
        for facility_id in FACILITY_IDS
        for service_code in ("001", "002")
    ],
    "accreditations": [accreditation(facility_id) for facility_id in FACILITY_IDS],
}
REFERENCE_SQL_BY_FACT = {
    star.FACT_CAPACITY: ("capacity_rows", ["id", "leitos", "leitos_sus"]),
    star.FACT_SERVICES: ("load_fact_services", ["id"]),
    star.FACT_ACCREDITATIONS: ("load_fact_accreditations", ["id"]),
}
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


def assert_facts_match_reference_sql(store: Store, source_dir: str) -> None:
    for fact, (query_name, columns) in REFERENCE_SQL_BY_FACT.items():
        expected = (
            connect_duckdb(source_dir)
            .sql(build_sql_statement(query_name))
            .to_arrow_table()
            .select(columns)
        )
        assert_same_rows(store.read(fact.name).select(columns).toArrow(), expected)


def list_fact_files(store: Store) -> list[set]:
    return [
        set(collect_sorted_rows(store.latest().read(f.name, located=True), FILE_COLUMN))
        for f in star.FACTS
    ]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> tuple[str, Path]:
    root = tmp_path_factory.mktemp("built")
    original_setting = spark.conf.get(COALESCE_PARTITIONS_KEY)
    source_dir = deliver(root / "source", **SOURCE_TABLES)
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    try:
        warehouse.build_warehouse(spark, source_dir, str(root / "stored"))
    finally:
        spark.conf.set(COALESCE_PARTITIONS_KEY, original_setting)
    return source_dir, root / "stored"


@pytest.fixture
def store(spark, built, output) -> Store:
    return Store(spark, shutil.copytree(built[1], output))


def make_study_with_unchanged_details(spark, source_dir: str, built) -> Study:
    source_overrides = dict.fromkeys(
        [schemas.SERVICES, schemas.ACCREDITATIONS], built[0]
    )
    return Study(spark, source_dir, elsewhere=source_overrides)


def test_find_differing_keys_compares_values_and_total_copy_counts(spark):
    def make_df(*rows):
        return spark.createDataFrame(rows, "key int, a string, b string, copies long")

    left_df = make_df(
        (1, "x", None, 2), (2, "x", None, 1), (3, "x", "y", 10**12), (4, "x", "y", 1)
    )
    right_df = make_df(
        *[(1, "x", None, 1)] * 2, (2, None, "x", 1), (3, "x", "y", 1), (5, "x", "y", 1)
    )
    assert collect_sorted_rows(
        find_differing_keys(left_df, right_df, "key", ["a", "b"])
    ) == [(2,), (3,), (4,), (5,)]

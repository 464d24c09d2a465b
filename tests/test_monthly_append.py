"""Appending a month adds rows to the warehouse without modifying existing data."""

import shutil

import pytest

from tests.support import (
    CITY,
    Stopped,
    accreditation,
    bed_row,
    code,
    deliver,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    service,
    inject_publish_failure,
)
from wardlens.operators import facts
from wardlens.operators.checks import IntegrityError, count_constraint_violations
from wardlens.plans import warehouse
from wardlens.plans.loading import get_rejected_table_name
from wardlens.sources import star
from wardlens.sources.store import Store

# In April, facility 1 has two versions and two registry rows, so the joins fan out to two capacity
# rows, each with 2 x 12 beds and two copies of its service. Facility 2 adds one capacity row, with
# one service and one accreditation.
EXPECTED_TOTALS = [
    (2024, 3, CITY, "Público", 1, 10, 4, 1, 0, 0),
    (2024, 4, CITY, "Público", 3, 48, 20, 5, 1, 2),
]


@pytest.fixture(scope="module")
def march(spark, tmp_path_factory) -> tuple[str, str]:
    """Build a March warehouse, add more source rows, and return (source path, warehouse path)."""
    root = tmp_path_factory.mktemp("march")
    source_dir = deliver(
        root / "source",
        facilities=[
            facility_row(1, sent=None, tipo_prestador="Público"),
            facility_row(1, sent="2024-04-01"),
            facility_row(2, sent="2024-04-09"),
            facility_row(3, sent="2024-04-09", co_cep="90000-000"),
        ],
        gazetteer=[neighbourhood_row(1)],
        beds=[bed_row(1, 10, 4), bed_row(1, 12, 5, "2024/04")],
        services=[service(1, label="Exames")],
    )
    warehouse.build_warehouse(
        spark, source_dir, str(root / "stored"), cutoff="2024-04-01"
    )
    deliver(
        source_dir,
        beds=[bed_row(1, 99)],
        services=[service(2)],
        accreditations=[accreditation(2)],
    )
    return source_dir, str(root / "stored")


@pytest.fixture
def folder(march, output) -> str:
    shutil.copytree(march[1], output)
    return march[0]


def list_stored_paths(spark, output: str) -> set[str]:
    snapshot = Store(spark, output).latest()
    return {path for table in star.TABLES for path in snapshot.paths(table.name)}


def test_append_is_idempotent_and_preserves_existing_files(spark, folder, output):
    paths_before = list_stored_paths(spark, output)
    store = Store(spark, output)
    assert (
        collect_sorted_rows(warehouse.append_warehouse_month(spark, folder, output))
        == EXPECTED_TOTALS
    )
    paths_after = list_stored_paths(spark, output)
    assert paths_before < paths_after
    assert collect_sorted_rows(store.read(star.DIM_SERVICES.name), "descricao") == [
        ("Exames",)
    ]
    assert collect_sorted_rows(
        store.read(get_rejected_table_name(star.DIM_FACILITIES)), "co_unidade"
    ) == [(code(3),)]

    assert (
        collect_sorted_rows(warehouse.append_warehouse_month(spark, folder, output))
        == EXPECTED_TOTALS
    )
    assert list_stored_paths(spark, output) == paths_after


def test_interrupted_append_publishes_nothing_and_succeeds_on_retry(
    spark, folder, output, monkeypatch
):
    paths_before = list_stored_paths(spark, output)
    inject_publish_failure(monkeypatch, 1)
    with pytest.raises(Stopped):
        warehouse.append_warehouse_month(spark, folder, output)
    assert list_stored_paths(spark, output) == paths_before
    assert (
        collect_sorted_rows(warehouse.append_warehouse_month(spark, folder, output))
        == EXPECTED_TOTALS
    )


def test_duplicate_fact_key_blocks_publishing_new_dimension_members(
    spark, folder, output, monkeypatch
):
    paths_before = list_stored_paths(spark, output)
    build_fact = facts.fact_services
    monkeypatch.setattr(
        facts, "fact_services", lambda *args: build_fact(*args).union(build_fact(*args))
    )
    with pytest.raises(IntegrityError, match="id is repeated"):
        warehouse.append_warehouse_month(spark, folder, output)
    assert list_stored_paths(spark, output) == paths_before


def test_members_deleted_from_source_still_match_and_persist_across_loads(
    spark, folder, source, output
):
    new_source_dir = source(
        facilities=[facility_row(1, sent="2024-04-01")],
        gazetteer=[neighbourhood_row(1)],
    )
    totals_df = warehouse.append_warehouse_month(spark, new_source_dir, output)
    assert collect_sorted_rows(
        totals_df, "mes", "capacity_rows", "new_member_rows"
    ) == [(3, 1, 0), (4, 2, 1)]
    warehouse.load_fact_services(spark, new_source_dir, output, "2024/04")
    snapshot = Store(spark, output).latest()
    assert count_constraint_violations(
        {table: snapshot.read(table.name) for table in star.TABLES}
    ).isEmpty()


def test_append_raises_when_warehouse_is_missing(spark, source, output):
    with pytest.raises(LookupError, match="no warehouse"):
        warehouse.append_warehouse_month(spark, source(), output)

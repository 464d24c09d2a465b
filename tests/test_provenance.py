"""Fact loads only insert dimension members, and each member records the month it was first loaded."""

import shutil

import pytest

from tests.support import (
    accreditation,
    bed_row,
    code,
    deliver,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    service,
)
from wardlens.operators.checks import count_constraint_violations
from wardlens.operators.members import get_active_members, with_provenance
from wardlens.plans import warehouse
from wardlens.sources import star
from wardlens.sources.store import Store

APRIL = "2024/04"
DETAIL_TABLES = {
    "gazetteer": [neighbourhood_row(1)],
    "beds": [bed_row(1, 10), bed_row(2, 7, month=APRIL)],
    "services": [service(1, label="exames"), service(2, label="exames")],
    "accreditations": [accreditation(2)],
}
# The April source drops facility 1's first version, which still matches in the stored dimension,
# and adds a new version and a new facility.
EXPECTED_TOTALS = [(3, "publico", 1, 10, 1, 0, 0), (4, "publico", 3, 7, 3, 1, 2)]


@pytest.fixture(scope="module")
def march(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the April source and March warehouse paths. April's spellings sort before March's."""
    root = tmp_path_factory.mktemp("provenance")
    march_source_dir = deliver(
        root / "old",
        facilities=[facility_row(1, tipo_prestador="publico")],
        **DETAIL_TABLES,
    )
    warehouse.build_warehouse(spark, march_source_dir, str(root / "stored"))
    april_facilities = [
        facility_row(facility_id, sent="2024-04-02", tipo_prestador="PUBLICO")
        for facility_id in (1, 2)
    ]
    april_details = DETAIL_TABLES | {"services": [service(1), service(2)]}
    return deliver(root / "new", facilities=april_facilities, **april_details), str(
        root / "stored"
    )


@pytest.fixture
def folder(march, output) -> str:
    shutil.copytree(march[1], output)
    return march[0]


def append(spark, source_dir: str, output: str) -> list[tuple]:
    totals_df = warehouse.append_warehouse_month(spark, source_dir, output)
    return collect_sorted_rows(totals_df.drop("ano", "municipio", "leitos_sus"))


def list_stable_files(store: Store) -> set[str]:
    snapshot = store.latest()
    dimension_paths = [snapshot.paths(table.name) for table in star.DIMENSIONS]
    return set().union(
        *dimension_paths,
        *(snapshot.paths(fact.name, ["2024/03"]) for fact in star.FACTS),
    )


def test_fact_loads_after_append_leave_rows_unchanged(spark, folder, output):
    store = Store(spark, output)
    assert append(spark, folder, output) == EXPECTED_TOTALS
    files_before = list_stable_files(store)
    rows_before = [collect_sorted_rows(store.read(fact.name)) for fact in star.FACTS]
    for fact in ("services", "capacity", "accreditations"):
        getattr(warehouse, f"load_fact_{fact}")(spark, folder, output, APRIL)
        assert list_stable_files(store) == files_before
        assert [
            collect_sorted_rows(store.read(fact.name)) for fact in star.FACTS
        ] == rows_before
    assert append(spark, folder, output) == EXPECTED_TOTALS


@pytest.mark.parametrize("fact", ["capacity", "services"])
def test_fact_load_before_append_produces_same_warehouse(spark, folder, output, fact):
    files_before = list_stable_files(Store(spark, output))
    assert (
        getattr(warehouse, f"load_fact_{fact}")(spark, folder, output, APRIL).count()
        == 2
    )
    assert files_before < list_stable_files(Store(spark, output))
    assert append(spark, folder, output) == EXPECTED_TOTALS


def test_provenance_is_preserved_across_appends_and_dimension_rebuild(
    spark, folder, output
):
    store = Store(spark, output)
    table = star.DIM_FACILITIES
    append(spark, folder, output)
    may_totals_df = warehouse.append_warehouse_month(spark, folder, output, "2024/05")
    assert collect_sorted_rows(may_totals_df, "mes", "new_member_rows") == [
        (3, 0),
        (4, 2),
        (5, 0),
    ]

    assert warehouse.load_dim_facilities(spark, folder, output).count() == 2
    provider_types_df = warehouse.load_dim_provider_types(spark, folder, output)
    assert collect_sorted_rows(provider_types_df, "nome") == [("PUBLICO",)]
    snapshot = store.latest()
    members_df = with_provenance(snapshot, table)
    assert collect_sorted_rows(
        members_df, "codigo_unidade", "arrival", "first_month"
    ) == [
        (code(1), "added", APRIL),
        (code(1), "founded", "2024/03"),
        (code(2), "added", APRIL),
    ]
    assert get_active_members(snapshot, table).count() == 2
    assert count_constraint_violations(
        {t: snapshot.read(t.name) for t in star.TABLES}
    ).isEmpty()


def test_renamed_neighbourhood_matches_new_name_without_updating_dimension_row(
    spark, folder, output, source
):
    renamed_source_dir = source(
        facilities=[facility_row(1, "Sé")], gazetteer=[neighbourhood_row(1, "Sé")]
    )
    assert (
        warehouse.load_fact_capacity(spark, renamed_source_dir, output, APRIL).count()
        == 1
    )
    localities_df = Store(spark, output).read(star.DIM_LOCALITIES.name)
    assert collect_sorted_rows(localities_df, "bairro_nome") == [("Centro",)]

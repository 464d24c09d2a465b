"""Tests for dimension members, rejected rows, key stability and persistence across loads."""

import pytest

from tests.support import (
    Stopped,
    accreditation,
    bed_row,
    code,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    correction_rule_row,
    service,
    inject_publish_failure,
)
from wardlens.plans import warehouse
from wardlens.plans.loading import get_rejected_table_name
from wardlens.sources import star
from wardlens.sources.store import Store

SOURCE_TABLES = {
    "facilities": [
        *[facility_row(1)] * 2,
        facility_row(2, tipo_estabelecimento="posto", tipo_prestador=""),
        facility_row(
            3, co_cnes="12345678", tipo_estabelecimento="UPA", tipo_prestador="público"
        ),
        facility_row(4, "Fora", tipo_estabelecimento="GONE", tipo_prestador="GONE"),
    ],
    "rules": [correction_rule_row(1, "Fora", None)],
    "gazetteer": [neighbourhood_row(1), neighbourhood_row(2, "x" * 257)],
    "beds": [
        bed_row(1, 1, month=month) for month in ("2023/12", "2023/12", "2023/13", None)
    ],
    "services": [service(1, "0a", "exames"), service(1, "0A"), service(1, "02", None)],
    "accreditations": [
        accreditation(1, "1", "CARDIO"),
        accreditation(1, "2", "NÃO ACHOU"),
    ],
}


@pytest.mark.parametrize(
    ("name", "table", "column", "members", "rejects"),
    [
        ("load_dim_periods", star.DIM_PERIODS, "mes", [3, 12], None),
        ("load_dim_localities", star.DIM_LOCALITIES, "bairro_nome", ["Centro"], 1),
        (
            "load_dim_facilities",
            star.DIM_FACILITIES,
            "codigo_unidade",
            [code(1), code(2)],
            1,
        ),
        (
            "load_dim_facility_types",
            star.DIM_FACILITY_TYPES,
            "nome",
            ["POSTO", "UPA"],
            None,
        ),
        ("load_dim_provider_types", star.DIM_PROVIDER_TYPES, "nome", ["PÚBLICO"], None),
        ("load_dim_services", star.DIM_SERVICES, "codigo", ["0A"], 1),
        ("load_dim_accreditations", star.DIM_ACCREDITATIONS, "codigo", ["1", "2"], 0),
    ],
)
def test_failed_load_publishes_nothing_and_reload_preserves_keys(
    spark, source, output, monkeypatch, name, table, column, members, rejects
):
    job = getattr(warehouse, name)
    folder = source(**SOURCE_TABLES)
    store = Store(spark, output)
    inject_publish_failure(monkeypatch, 1)
    with pytest.raises(Stopped):
        job(spark, folder, output)
    assert store.latest().tables() == []

    initial_df = job(spark, folder, output)
    assert collect_sorted_rows(initial_df, column) == [(member,) for member in members]
    job(spark, source(**dict.fromkeys(SOURCE_TABLES, [])), output)
    assert collect_sorted_rows(store.read(table.name)) == collect_sorted_rows(
        initial_df
    )
    assert (
        rejects is None or store.read(get_rejected_table_name(table)).count() == rejects
    )


def test_fact_loads_reuse_existing_warehouse_tables(spark, source, output):
    months = [f"{year}/{month:02d}" for year in (2022, 2023) for month in range(1, 13)]
    folder = source(
        **SOURCE_TABLES | {"beds": [bed_row(1, 1, month=month) for month in months]}
    )
    store = Store(spark, output)

    def get_table_paths() -> dict:
        return {table: store.latest().paths(table.name) for table in star.TABLES}

    warehouse.load_dim_periods(spark, folder, output, "2023/12")
    warehouse.load_dim_accreditations(spark, folder, output, unknown_op="=")
    warehouse.load_fact_capacity(spark, folder, output)
    paths_before = get_table_paths()
    warehouse.load_fact_services(spark, folder, output)
    written_tables = {
        table
        for table, paths in get_table_paths().items()
        if paths != paths_before[table]
    }
    assert written_tables == {star.DIM_SERVICES, star.FACT_SERVICES}

    source(
        accreditations=[accreditation(5, "3", "BUCAL")], facilities=[facility_row(5)]
    )
    accreditations_df = warehouse.load_fact_accreditations(spark, folder, output)
    assert set(collect_sorted_rows(accreditations_df, "descricao")) == {
        ("BUCAL",),
        ("CARDIO",),
        ("DESCONHECIDO",),
    }
    assert store.read(star.DIM_PERIODS.name).count() == 24 + 1

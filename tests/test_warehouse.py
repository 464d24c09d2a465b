"""Tests for warehouse loads with duplicate rows, reruns and failures."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    CITY,
    accreditation,
    assert_matches_reference_sql,
    bed_row,
    code,
    deliver,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    service,
)
from wardlens.operators import dimensions
from wardlens.operators.checks import IntegrityError, count_constraint_violations
from wardlens.plans import regions, warehouse
from wardlens.plans.loading import get_rejected_table_name
from wardlens.sources import star
from wardlens.sources.store import Store

OTHER_CITY = "110001"


@pytest.fixture
def tables() -> dict[str, list[dict]]:
    return {
        "facilities": [
            facility_row(1, at=(0, 0)),
            facility_row(1, at=(0, 0)),
            facility_row(2),
            facility_row(3, "Ilha"),
            facility_row(4, "Nowhere"),
            facility_row(5, co_cep="90000-000"),
            facility_row(code(1, OTHER_CITY), tipo_prestador="PRIVADO"),
        ],
        "gazetteer": [
            neighbourhood_row(1, residents=100, income=2),
            neighbourhood_row(2, "Ilha", residents=300, income=4),
            neighbourhood_row(3, municipio_cod_correios=OTHER_CITY),
        ],
        "beds": [bed_row(1, 10), bed_row(1, 5), bed_row(2, 7, 7, "2024/02")],
        "services": [service(2), service(2), service(2, None)],
        "accreditations": [accreditation(1)],
    }


def read_stored_ids(store: Store) -> dict[str, list]:
    return {
        table.name: collect_sorted_rows(store.read(table.name), "id")
        for table in star.TABLES
    }


def test_duplicate_registry_rows_multiply_beds_and_missing_beds_are_null(
    spark, source, tables
):
    capacity_df = warehouse.load_fact_capacity(spark, source(**tables))
    assert collect_sorted_rows(capacity_df, "codigo_unidade", "leitos") == [
        (code(1, OTHER_CITY), None),
        (code(1), 30),
        (code(2), None),
        (code(3), None),
    ]


def test_detail_facts_stay_deduplicated_after_month_reload(
    spark, source, output, tables
):
    folder = source(**tables)
    assert warehouse.load_fact_services(spark, folder, output, dedupe=True).count() == 1
    warehouse.load_fact_capacity(spark, folder, output)
    assert Store(spark, output).read(star.FACT_SERVICES.name).count() == 1


def test_region_profiles_with_and_without_weighting_and_deduplication(
    spark, source, tables
):
    folder = source(**tables)
    columns = ("populacao", "renda_media", "poder_aquisitivo")

    def get_city_row(report_df):
        return collect_sorted_rows(
            report_df.filter(F.col("municipio") == CITY), *columns
        )[0]

    assert get_city_row(regions.region_profile(spark, folder)) == (400, 3, 1200)
    assert get_city_row(regions.region_profile(spark, folder, weighted=True)) == (
        400,
        3.5,
        1400,
    )
    by_provider_df = regions.region_provider_profile(spark, folder)
    assert get_city_row(by_provider_df) == pytest.approx((500, 8 / 3, 4000 / 3))
    deduplicated_df = regions.region_provider_profile(
        spark, folder, once_per_locality=True
    )
    assert get_city_row(deduplicated_df) == (400, 3, 1200)


def test_load_with_constraint_violation_writes_nothing(spark, source, output, tables):
    tables["gazetteer"].append(neighbourhood_row(1, "Same code"))
    with pytest.raises(IntegrityError, match="dim_localidades: id is repeated"):
        warehouse.load_fact_capacity(spark, source(**tables), output)
    assert not [path for path in Path(output).rglob("*") if path.is_file()]


def test_reload_from_changed_sources_preserves_other_months(
    spark, tmp_path, output, tables
):
    store = Store(spark, output)
    capacity_table = star.FACT_CAPACITY.name
    old_folder = deliver(tmp_path / "old", **tables)
    warehouse.load_fact_capacity(spark, old_folder, output, "2024/02")
    warehouse.load_fact_services(spark, old_folder, output, "2024/03")
    february_paths = store.latest().paths(capacity_table, ["2024/02"])

    new_folder = deliver(
        tmp_path / "new",
        **{**tables, "facilities": [facility_row(2, no_fantasia="New")]},
    )
    assert (
        warehouse.load_fact_capacity(spark, new_folder, output, "2024/03").count() == 1
    )

    assert store.latest().paths(capacity_table, ["2024/02"]) == february_paths
    assert store.read(capacity_table).count() == 4 + 1
    assert store.read(star.FACT_SERVICES.name).count() == 2
    assert count_constraint_violations(
        {table: store.read(table.name) for table in star.TABLES}
    ).isEmpty()
    assert warehouse.match_loaded_facilities(spark, new_folder, output).count() == 2


def test_city_study_overwrites_previous_run(spark, source, output, tables):
    folder = source(**tables)
    store = Store(spark, output)
    warehouse.run_city_study(spark, folder, output, month="2024/02")
    warehouse.run_city_study(spark, folder, output, municipality=OTHER_CITY)
    counts_df = store.read("region_provider_counts")
    assert collect_sorted_rows(counts_df) == [
        (OTHER_CITY, "Norte", "Zona Norte", "PRIVADO", 1)
    ]
    assert store.read("region_profile").count() == 1
    assert store.read("region_provider_profile").count() == 1
    assert store.read(star.FACT_CAPACITY.name).count() == 1
    assert store.read(star.DIM_PROVIDER_TYPES.name).count() == 2


def test_manual_rows_are_appended_by_position_and_validated(spark, output):
    seed_result = dimensions.seed_localities(
        spark, [neighbourhood_row(1), neighbourhood_row(2, "x" * 257)]
    )
    with Store(spark, output).release() as release:
        star.create_warehouse(release)
        star.append_table(release, star.DIM_LOCALITIES, seed_result.members)
        for select_list in ("'k', '2024' AS mes, 3 AS ano", "'k', 2024, NULL"):
            star.append_table(
                release, star.DIM_PERIODS, spark.sql(f"SELECT {select_list}")
            )
        star.append_table(
            release, star.FACT_ACCREDITATIONS, spark.sql("SELECT 'a', 'gone', NULL")
        )
    assert (
        release.read(star.DIM_LOCALITIES.name).count(),
        seed_result.rejected.count(),
    ) == (1, 1)
    assert collect_sorted_rows(release.read(star.DIM_PERIODS.name)) == [
        ("k", 2024, None),
        ("k", 2024, 3),
    ]
    assert collect_sorted_rows(
        count_constraint_violations({t: release.read(t.name) for t in star.TABLES})
    ) == [
        (star.DIM_PERIODS.name, "id is repeated", 1),
        (star.DIM_PERIODS.name, "mes is missing", 1),
        (star.FACT_CAPACITY.name, "id is referred to but absent", 1),
    ]


def test_backfill_reloads_only_changed_months(spark, source, output):
    folder = source(
        facilities=[facility_row(1)],
        gazetteer=[neighbourhood_row(1)],
        beds=[bed_row(1, 10, month="2024/02"), bed_row(1, 20)],
    )
    store = Store(spark, output)
    capacity_table = star.FACT_CAPACITY.name

    def run_backfill() -> list[tuple]:
        summary_df = warehouse.backfill_capacity_months(spark, folder, output)
        return collect_sorted_rows(summary_df, "mes", "capacity_rows", "leitos")

    run_backfill()
    files_before = set(Path(output).rglob("*"))
    march_paths = store.latest().paths(capacity_table, ["2024/03"])
    assert run_backfill() == [(2, 1, 10), (3, 1, 20)]
    assert set(Path(output).rglob("*")) == files_before

    source(beds=[bed_row(1, 5, month="2024/02")])
    assert run_backfill() == [(2, 1, 15), (3, 1, 20)]
    assert store.latest().paths(capacity_table, ["2024/03"]) == march_paths
    source(facilities=[facility_row(2)], beds=[bed_row(2, 7, month="2024/04")])
    assert run_backfill() == [(2, 2, 15), (3, 2, 20), (4, 2, 7)]


def test_build_summary_counts_only_the_loaded_month(spark, source, output, tables):
    folder = source(**tables)
    warehouse.load_fact_capacity(spark, folder, output, "2024/02")
    summary_df = warehouse.build_warehouse(spark, folder, output)
    row_counts = dict(collect_sorted_rows(summary_df, "table_name", "row_count"))
    assert (row_counts[star.DIM_PERIODS.name], row_counts[star.FACT_CAPACITY.name]) == (
        1,
        4,
    )
    assert Store(spark, output).read(star.FACT_CAPACITY.name).count() == 8


def test_municipality_filter_does_not_match_by_prefix(spark, source):
    longer_code_row = neighbourhood_row(2, municipio_cod_correios=CITY + "2")
    folder = source(gazetteer=[neighbourhood_row(1), longer_code_row])
    assert collect_sorted_rows(
        regions.region_profile(spark, folder, CITY), "municipio"
    ) == [(CITY,)]

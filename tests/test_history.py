"""Tests for facility validity periods (SCD Type 2) and the assignment of months to versions."""

from pyspark.sql import functions as F

from tests.awkward import make_edge_case_tables
from tests.support import (
    bed_row,
    facility_row,
    parse_utc_timestamp,
    neighbourhood_row,
    collect_sorted_rows,
)
from wardlens.operators.history import TRACKED_COLUMNS, build_validity_periods
from wardlens.plans.cleansing import current_facilities
from wardlens.plans.history import HISTORY_TABLE, facility_history
from wardlens.sources.store import Store


def test_month_is_assigned_to_version_valid_at_month_start(
    spark, source, output, configure
):
    configure({"spark.sql.session.timeZone": "America/Sao_Paulo"})
    moved_at = "2024-02-01"
    returned_at = "2024-03-01T00:00:00.000001"
    source_dir = source(
        facilities=[
            facility_row(1, sent=None),
            facility_row(
                1, sent="2024-01-10", tipo_prestador="Público", co_cep="90000000"
            ),
            facility_row(1, sent=moved_at),
            facility_row(1, "Ilha", sent=moved_at),
            facility_row(1, sent=returned_at),
            facility_row(1, "Nowhere", sent="2024-03-20"),
            facility_row(None),
        ],
        gazetteer=[neighbourhood_row(1), neighbourhood_row(2, "Ilha")],
        beds=[
            bed_row(1, 9, 1, "1999/12"),
            *[bed_row(1, 9, 2, "2024/02")] * 2,
            bed_row(1, 9, 8, "2024/03"),
            bed_row(1, 9, -5, "2024/04"),
            bed_row(1, 9, 7, "2024/13"),
        ],
    )
    facility_history(spark, source_dir, output)
    periods = (
        facility_history(spark, source_dir, output)
        .toArrow()
        .sort_by("version")
        .to_pydict()
    )
    change_times = [
        parse_utc_timestamp(moved_at),
        parse_utc_timestamp(returned_at),
        parse_utc_timestamp("2024-03-20"),
    ]
    assert (periods["valid_from"], periods["valid_to"]) == (
        [None, *change_times],
        [*change_times, None],
    )
    assert periods["bairro_cod_correios"] == [1, 2, 1, None]
    assert (periods["bed_months"], periods["sus_bed_months"]) == (
        [1, 2, 0, 1],
        [1, 12, 0, 0],
    )
    assert collect_sorted_rows(Store(spark, output).read(HISTORY_TABLE), "version") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_latest_version_matches_current_facility(spark, source):
    source_dir = source(**make_edge_case_tables())
    latest_df = facility_history(spark, source_dir).filter("valid_to IS NULL")
    current_df = current_facilities(spark, source_dir)
    assert collect_sorted_rows(
        latest_df, "co_unidade", *TRACKED_COLUMNS
    ) == collect_sorted_rows(current_df, "co_unidade", *TRACKED_COLUMNS)


def test_validity_periods_span_range_partitions_for_facility_with_many_versions(spark):
    states_df = spark.range(20_000).selectExpr(
        "'busy' AS co_unidade",
        "timestamp_seconds(id) AS time",
        "struct(if(id BETWEEN 6000 AND 15009, 0, id DIV 10 % 2) AS flag) AS state",
    )
    periods_df = build_validity_periods(states_df).select(
        "version", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")
    )
    bounds = [None, *range(10, 6_001, 10), *range(15_010, 20_000, 10), None]
    assert collect_sorted_rows(periods_df) == list(
        zip(range(1, len(bounds)), bounds, bounds[1:])
    )

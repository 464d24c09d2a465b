"""Streaming jobs converge to the batch result regardless of micro-batch splits and restarts."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    bed_row,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    inject_publish_failure,
)
from wardlens.sources.store import Store
from wardlens.streaming import beds, registry


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (registry.stream_clean_registry, "facilities"),
        (registry.stream_region_provider_counts, "facilities"),
        (beds.stream_region_beds, "beds"),
        (beds.stream_bed_arrivals, "beds"),
        (beds.stream_bed_drop_alerts, "beds"),
    ],
)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, source, output, monkeypatch, job, feed
):
    tables = make_edge_case_tables()
    rows = tables.pop(feed)
    folder = source(**tables, **{feed: rows[::2]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_publish_failure(patch, 1, after_publishing=True)
        job(spark, folder, output)

    source(**{feed: rows[1::2]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        inject_publish_failure(patch, 1)
        job(spark, folder, output)

    assert_matches_reference_sql(job(spark, folder, output), job.__name__, folder)


def test_relocated_facility_is_removed_from_previous_group(spark, source, output):
    gazetteer = [neighbourhood_row(1), neighbourhood_row(2, "Ilha", "Sul")]
    folder = source(gazetteer=gazetteer)

    def ingest_and_get_counts(version: dict) -> list[tuple]:
        source(facilities=[version])
        counts_df = registry.stream_region_provider_counts(spark, folder, output)
        return collect_sorted_rows(counts_df, "regiao_nome", "facilities")

    assert ingest_and_get_counts(facility_row(1, "Ilha", sent="2024-02-01")) == [
        ("Sul", 1)
    ]
    assert ingest_and_get_counts(facility_row(1, "Centro", sent="2024-03-01")) == [
        ("Norte", 1)
    ]
    assert ingest_and_get_counts(facility_row(1, "Ilha", sent="2024-01-01")) == [
        ("Norte", 1)
    ]
    assert ingest_and_get_counts(facility_row(1, "Nowhere", sent="2024-04-01")) == []


def test_relocation_writes_one_membership_row_and_two_count_deltas(
    spark, source, output
):
    gazetteer = [neighbourhood_row(i, f"B{i}", f"R{i}") for i in range(50)]
    folder = source(
        gazetteer=gazetteer, facilities=[facility_row(i, f"B{i}") for i in range(50)]
    )
    registry.stream_region_provider_counts(spark, folder, output)
    source(facilities=[facility_row(0, "B1", sent="2024-02-01")])
    counts_df = registry.stream_region_provider_counts(spark, folder, output)
    assert collect_sorted_rows(counts_df, "regiao_nome", "facilities")[:2] == [
        ("R1", 2),
        ("R10", 1),
    ]
    tables = (registry.MEMBERSHIP_TABLE, registry.COUNTS_TABLE)
    assert [Store(spark, output).read(table.name).count() for table in tables] == [
        51,
        52,
    ]


def test_late_reports_raise_update_and_retract_alerts(spark, source, output):
    def ingest_and_get_alerts(*reports: dict) -> list[tuple]:
        alerts_df = beds.stream_bed_drop_alerts(
            spark, source(beds=list(reports)), output
        )
        return collect_sorted_rows(alerts_df, "competencia", "beds_lost")

    assert (
        ingest_and_get_alerts(
            bed_row(1, 0, 50, "2024/01"), bed_row(1, 0, 500, "2023/11")
        )
        == []
    )
    assert ingest_and_get_alerts(bed_row(1, 0, 100, "2023/12")) == [
        ("2023/12", 400),
        ("2024/01", 50),
    ]
    assert ingest_and_get_alerts(bed_row(1, 0, 30, "2024/01")) == [
        ("2023/12", 400),
        ("2024/01", 20),
    ]
    assert ingest_and_get_alerts(bed_row(1, 0, 1, "2024/01")) == [("2023/12", 400)]


def test_every_bed_report_is_either_counted_or_quarantined(spark, source, output):
    reports = [
        bed_row(1, 5),
        bed_row(1, 5),
        bed_row(2, 5),
        bed_row(None, 5),
        bed_row(1, 5, 0, "?"),
    ]
    folder = source(
        facilities=[facility_row(1)], gazetteer=[neighbourhood_row(1)], beds=reports
    )
    assert collect_sorted_rows(
        beds.stream_region_beds(spark, folder, output), "bed_rows"
    ) == [(2,)]
    assert Store(spark, output).read(beds.QUARANTINE_TABLE).count() == 3


def test_new_file_with_old_modification_time_is_ingested(spark, source, output):
    folder = source(beds=[bed_row(1, 5)])
    beds.stream_bed_arrivals(spark, folder, output)
    existing_paths = set(Path(folder).rglob("*"))
    for path in set(Path(source(beds=[bed_row(1, 5)])).rglob("*")) - existing_paths:
        os.utime(path, (0, 0))
    arrivals_df = beds.stream_bed_arrivals(spark, folder, output)
    assert collect_sorted_rows(arrivals_df, "received_rows", "distinct_rows") == [
        (2, 1)
    ]

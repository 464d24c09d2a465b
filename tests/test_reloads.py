"""Backfilling months needs no extra scan of the bed reports to compute their lineage."""

import pytest

from tests.support import bed_row, facility_row, neighbourhood_row, collect_sorted_rows
from wardlens.plans import loading, study, warehouse
from wardlens.sources.store import Store


def test_backfill_computes_checksums_once_for_reported_and_reloaded_months(
    spark, source, output, monkeypatch
):
    beds = [bed_row(1, 5, month="2024/02")] * 2 + [
        bed_row(None, 1),
        bed_row(1, 1, month=None),
    ]
    folder = source(
        facilities=[facility_row(1)], gazetteer=[neighbourhood_row(1)], beds=beds
    )
    expected = study.Study(spark, folder).capacity_origins(
        ["2023/12", "2024/02", "2024/03"]
    )
    calls = []
    original_bed_checksums = study.bed_checksums

    def spy_bed_checksums(*args) -> dict:
        calls.append(args)
        return original_bed_checksums(*args)

    monkeypatch.setattr(study, "bed_checksums", spy_bed_checksums)
    totals_df = warehouse.backfill_capacity_months(
        spark, folder, output, ["2023/12", "2024/02"]
    )
    assert collect_sorted_rows(totals_df, "mes", "leitos") == [
        (2, 10),
        (3, None),
        (12, None),
    ]
    snapshot = Store(spark, output).latest()
    assert {
        month: loading.get_month_lineage(snapshot, month) for month in expected
    } == expected
    assert len(calls) == 1


def test_backfill_rejects_malformed_month(spark, source, output):
    folder = source(beds=[bed_row(1, 5, month="2024/3")])
    with pytest.raises(ValueError, match="YYYY/MM"):
        warehouse.backfill_capacity_months(spark, folder, output, ["2024/3"])
    assert not Store(spark, output).latest().tables()

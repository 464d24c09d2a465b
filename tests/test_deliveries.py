"""Tests that merging deliveries is idempotent and independent of their order and batching."""

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_matches_reference_sql,
    bed_row,
    code,
    facility_row,
    collect_sorted_rows,
    inject_publish_failure,
)
from wardlens.plans import deliveries
from wardlens.plans.study import Study
from wardlens.sources.store import Store


def test_upsert_preserves_keys_and_failure_leaves_previous_table_intact(
    spark, source, output, monkeypatch
):
    folder = source(
        facilities=[
            facility_row(1, "Old", sent=None),
            facility_row(1, "New", sent="2024-04-01"),
            facility_row(2, sent="2024-03-31T23:59:59"),
            facility_row(3, sent="2024-05-01"),
        ]
    )
    inject_publish_failure(monkeypatch, 2)
    with pytest.raises(Stopped):
        deliveries.upsert_facilities(spark, folder, output)
    previous_df = deliveries.FACILITY_TABLE.read(Store(spark, output).latest())
    assert collect_sorted_rows(previous_df, "co_unidade", "no_bairro") == [
        (code(1), "Old"),
        (code(2), "Centro"),
    ]

    merged_df = deliveries.upsert_facilities(spark, folder, output)
    assert collect_sorted_rows(merged_df, "co_unidade", "no_bairro", "outcome") == [
        (code(1), "New", "updated"),
        (code(2), "Centro", "kept"),
        (code(3), "Centro", "inserted"),
    ]
    assert collect_sorted_rows(merged_df, "co_unidade", "id")[
        :2
    ] == collect_sorted_rows(previous_df, "co_unidade", "id")
    assert collect_sorted_rows(
        deliveries.upsert_facilities(spark, folder, output)
    ) == collect_sorted_rows(merged_df)


def test_bed_merge_resumes_after_failure_and_processes_only_changes(
    spark, source, output, monkeypatch
):
    folder = source(beds=make_edge_case_tables()["beds"])
    store = Store(spark, output)
    inject_publish_failure(monkeypatch, 3)
    with pytest.raises(Stopped):
        deliveries.merge_bed_corrections(
            spark, folder, output, deliveries_per_release=2
        )
    resumed_df = deliveries.merge_bed_corrections(spark, folder, output)
    assert_matches_reference_sql(resumed_df, "merge_bed_corrections", folder)

    march_paths = store.latest().paths(deliveries.BED_TABLE, ["2024/03"])
    rejected_count = store.read(deliveries.REJECTED_BED_TABLE).count()
    source(
        beds=[
            bed_row(facility_id, 99, 9, "2024/02", sent="2024-09-01")
            for facility_id in (1, None)
        ]
    )
    corrected_df = deliveries.merge_bed_corrections(spark, folder, output)
    assert_matches_reference_sql(corrected_df, "merge_bed_corrections", folder)
    assert store.latest().paths(deliveries.BED_TABLE, ["2024/03"]) == march_paths
    assert store.read(deliveries.REJECTED_BED_TABLE).count() == rejected_count + 1


def test_small_nationwide_delivery_writes_only_changed_rows(spark, source, output):
    facility_codes = [code(i, str(100_000 + i)) for i in range(400)]
    rows = [facility_row(facility_code) for facility_code in facility_codes]
    rows += [
        facility_row(facility_code, "New", sent="2024-05-01")
        for facility_code in facility_codes[::10]
    ]
    registry_df = Study(spark, source(facilities=rows)).registry
    store = Store(spark, output)

    def merge_and_count_rows(predicate: str, delivery_number: int) -> int:
        deliveries.merge_facility_delivery(
            store, registry_df.filter(predicate), delivery_number
        )
        return store.read(deliveries.FACILITY_TABLE.name).count()

    assert merge_and_count_rows("no_bairro = 'Centro'", 1) == 400
    assert merge_and_count_rows("no_bairro = 'New'", 2) == 440
    assert merge_and_count_rows("no_bairro = 'New'", 2) == 440
    # The table is compacted once most of its stored rows would be superseded.
    assert merge_and_count_rows("true", 3) == 400
    assert (
        deliveries.FACILITY_TABLE.read(store.latest())
        .filter("no_bairro = 'New'")
        .count()
        == 40
    )

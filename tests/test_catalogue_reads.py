"""Tests that a catalogue dimension's members and rejected rows come from a single source scan."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import SOURCE_SCHEMAS, accreditation, collect_sorted_rows, service
from wardlens.plans import loading
from wardlens.plans.study import Study
from wardlens.sources import star
from wardlens.sources.store import Store

VALID_ROWS = [
    (1, "1", "Uti"),
    (2, "1", "UTI"),
    (2, "1", "UTI"),
    (None, "2", ""),
    (3, "", "Exames"),
]
INVALID_ROWS = [
    (1, None, "UTI"),
    (1, None, "UTI"),
    (2, None, "UTI"),
    (2, "3", None),
    (None,) * 3,
]


@pytest.mark.parametrize(
    ("table", "alias", "row", "times"),
    [
        (star.DIM_SERVICES, "services", service, 2),
        (star.DIM_SERVICES, "services", service, 0),
        (star.DIM_ACCREDITATIONS, "accreditations", accreditation, 1),
    ],
)
def test_members_and_rejected_rows_come_from_one_scan(
    spark, source, output, monkeypatch, table, alias, row, times
):
    folder = source(
        **{alias: [row(*values) for values in VALID_ROWS + INVALID_ROWS] * times}
    )
    store = Store(spark, output)
    source_scans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer: DataFrameWriter, path: str) -> None:
        source_scans.append(
            any(
                f"/{SOURCE_SCHEMAS[alias]}.parquet/" in file
                for file in writer._df.inputFiles()
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    members_df = loading.load_dimension(store, Study(spark, folder), table)
    rejected_rows = collect_sorted_rows(
        store.read(loading.get_rejected_table_name(table))
    )
    expected = Study(spark, folder).dimension(table)
    assert collect_sorted_rows(members_df) == collect_sorted_rows(expected.members)
    assert (
        rejected_rows == collect_sorted_rows(expected.rejected)
        and len(rejected_rows) == len(INVALID_ROWS) * times
    )
    assert sum(source_scans) == 1

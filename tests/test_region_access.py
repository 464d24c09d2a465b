"""Monthly regional access against hand-computed values, with a move, a correction and a gap."""

import pytest

from tests.support import bed_row, facility_row, neighbourhood_row, collect_sorted_rows
from wardlens.plans.history import REGION_ACCESS_TABLE, monitor_region_access
from wardlens.sources.store import Store

# A tenth of a degree of latitude.
SPACING_KM = 11.119493


def test_beds_and_distances_use_point_in_time_facility_version(spark, source, output):
    versions = [
        facility_row(1, at=(10, 20), sent="2023-06-01"),
        facility_row(1, "Ilha", at=(10.1, 20), sent="2024-01-01T00:00:01"),
    ]
    beds = [
        bed_row(1, 9, 4, "2023/11"),
        bed_row(1, 9, 9, "2024/01", sent="2024-02-01"),
        bed_row(1, 9, 2, "2024/01", sent="2024-02-02"),
        bed_row(1, 9, 6, "2024/02"),
        bed_row(1, 9, 50, "2024/02", kind=None),
    ]
    gazetteer = [
        neighbourhood_row(1, residents=100, at=(10, 20)),
        neighbourhood_row(2, "Sem ponto", residents=300),
        neighbourhood_row(3, "Ilha", "Sul", residents=0, at=(10.1, 20)),
    ]
    folder = source(facilities=versions * 2, beds=beds * 2, gazetteer=gazetteer)
    expected = [
        ("Norte", 2023, 11, 400, 4, 100, 0, 100, None),
        ("Norte", 2024, 1, 400, 2, 50, 0, 100, None),
        ("Norte", 2024, 2, 400, 0, 0, SPACING_KM, 0, 100),
        ("Norte", 2024, 3, 400, 0, 0, None, 0, 0),
        ("Sul", 2023, 11, 0, 0, None, None, 0, None),
        ("Sul", 2024, 1, 0, 0, None, None, 0, None),
        ("Sul", 2024, 2, 0, 6, None, None, 0, 0),
        ("Sul", 2024, 3, 0, 0, None, None, 0, 0),
    ]
    Store(spark, output).publish(REGION_ACCESS_TABLE, spark.range(3))
    access_df = monitor_region_access(spark, folder, output).drop("municipio")
    assert collect_sorted_rows(access_df) == [pytest.approx(row) for row in expected]
    assert Store(spark, output).read(REGION_ACCESS_TABLE).count() == len(expected)

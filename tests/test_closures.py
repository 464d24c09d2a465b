"""Tests for hospital closure impact, using hand-computed results for points on one meridian."""

import pytest

from tests.support import (
    bed_row,
    code,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
)
from wardlens.plans.access import hospital_closure_impact

# Length of 0.01 degrees of latitude.
STEP_KM = 1.1119493


def coordinates_at(steps: int) -> tuple:
    return 10 + steps / 100, 20


def test_closure_reassigns_residents_to_next_nearest_or_colocated_hospital(
    spark, source
):
    hospitals = {
        1: coordinates_at(0),
        2: coordinates_at(12),
        3: coordinates_at(12),
        4: coordinates_at(-20),
        5: (None, None),
    }
    neighbourhoods = [
        (100, coordinates_at(0)),
        (300, coordinates_at(5)),
        (350, coordinates_at(-9)),
        (70, coordinates_at(13)),
        (0, coordinates_at(1)),
        (9, (None, None)),
    ]
    folder = source(
        facilities=[
            facility_row(facility_id, at=coords)
            for facility_id, coords in hospitals.items()
        ]
        * 2,
        beds=[bed_row(facility_id, 9, facility_id) for facility_id in hospitals],
        gazetteer=[
            neighbourhood_row(i, f"Bairro {i}", residents=residents, at=coords)
            for i, (residents, coords) in enumerate(neighbourhoods)
        ],
    )
    mean_steps = (100 * 12 + 300 * 2 + 350 * 2) / 750
    expected = [
        (code(1), 1, 3, 750, 100, mean_steps * STEP_KM, 12 * STEP_KM, code(2), 400),
        (code(2), 2, 1, 70, 0, 0, 0, code(3), 70),
        (code(3), 3, 0, 0, 0, None, None, None, None),
        (code(4), 4, 0, 0, 0, None, None, None, None),
    ]
    actual = collect_sorted_rows(
        hospital_closure_impact(spark, folder).drop("municipio")
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_closing_only_hospital_has_no_fallback_and_residents_in_range_lose_access(
    spark, source
):
    folder = source(
        facilities=[facility_row(1, at=coordinates_at(0))],
        beds=[bed_row(1, 9, 4)],
        gazetteer=[
            neighbourhood_row(1, at=coordinates_at(1)),
            neighbourhood_row(2, "Ilha", residents=30, at=coordinates_at(3)),
        ],
    )
    impact_df = hospital_closure_impact(spark, folder, distance_km=2.0).drop(
        "municipio"
    )
    assert collect_sorted_rows(impact_df) == [
        (code(1), 4, 2, 130, 100, None, None, None, None)
    ]

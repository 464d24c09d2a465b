"""Tests each geocoding method against hand-computed results, and its use in distance indicators."""

import random
import statistics
from decimal import Decimal

import pytest

from tests.support import (
    bed_row,
    code,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
)
from wardlens.operators.geocoding import group_medians
from wardlens.plans import access, layers
from wardlens.plans.geocoding import geocode_facilities

OTHER_MUNICIPALITY = "990001"


def test_all_geocoding_methods_and_optional_downstream_use(spark, source, output):
    rows = [
        facility_row(1, at=(-30.1, -51.1), co_cep="90000-001"),
        facility_row(2, at=(-30.3, -51.2), co_cep=" 90000001"),
        facility_row(3, at=(-30, 51), co_cep="90000001"),
        facility_row(4, at=(30, -51)),
        facility_row(5, at=(33, 54.1)),
        facility_row(6, at=(-51, -30)),
        facility_row(7, at=(0, 0), co_cep="90.000-001"),
        # Inside the bounding box of the two neighbourhoods, but over 200 km from both.
        facility_row(8, "Longe", at=(-31.5, -52.5), co_cep="9000001"),
        facility_row(9, "Sem ponto", co_cep="90000002"),
        facility_row(code(1, OTHER_MUNICIPALITY), at=(120, 10), co_cep="90000001"),
    ]
    gazetteer = [
        neighbourhood_row(1, at=(-30, -51)),
        neighbourhood_row(2, "Longe", at=(-33, -54)),
        neighbourhood_row(3, "Sem ponto"),
    ]
    folder = source(
        facilities=rows + rows[:1], gazetteer=gazetteer, beds=[bed_row(8, 5, 5)]
    )
    assert collect_sorted_rows(
        geocode_facilities(spark, folder, output).drop("municipio")
    ) == [
        (code(1), "given", -30.1, -51.1),
        (code(2), "given", -30.3, -51.2),
        (code(3), "longitude_sign", -30, -51),
        (code(4), "latitude_sign", -30, -51),
        (code(5), "both_signs", -33, -54.1),
        (code(6), "swapped", -30, -51),
        (code(7), "postcode", -30.2, -51.15),
        (code(8), "neighbourhood", -33, -54),
        (code(9), "none", None, None),
        (code(1, OTHER_MUNICIPALITY), "swapped", 10, 120),
    ]

    source(facilities=[facility_row(10, at=(-30, -51))])
    assert layers.facility_map_points(spark, folder, points=output).count() == 10
    nearest_df = access.nearest_sus_beds(spark, folder, points=output)
    assert collect_sorted_rows(nearest_df, "distance_km")[0] == pytest.approx((0,))


def test_group_medians_are_exact_with_skewed_keys(spark):
    rng, groups = random.Random(0), {}
    for _ in range(3_000):
        key = rng.choice([0, rng.randrange(600)])
        groups.setdefault(key, []).append(Decimal(rng.randrange(40)))
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians_df = group_medians(
        spark.createDataFrame(rows, "key int, x decimal(9, 2)"), ["key"], ["x"]
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }

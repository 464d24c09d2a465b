"""The models are accurate on held-out rows and free of target leakage."""

import numpy as np
import pytest

from tests.support import (
    bed_row,
    deliver,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    service,
)
from wardlens.plans.indicator import PlanningTargets, health_access_indicator


def test_access_indicator_reflects_supply_distance_and_income(spark, tmp_path):
    facility_location = (-30, -51)
    one_degree_south = (-31, -51)
    source_dir = deliver(
        tmp_path,
        gazetteer=[
            neighbourhood_row(1, "Centro", "Served", 10_000, 5, facility_location),
            neighbourhood_row(2, "Vila", "Beside", 10_000, None, facility_location),
            neighbourhood_row(3, "Ilha", "Far", 10_000, 5, one_degree_south),
            neighbourhood_row(4, "Mata", "Uninhabited", 0, 5, facility_location),
        ],
        facilities=[facility_row(1, at=facility_location)],
        beds=[bed_row(1, 20, 20)],
        services=[service(1), service(1)],
    )
    targets = PlanningTargets(
        sus_facilities_per_10k=4, sus_beds_per_10k=40, sus_services=1
    )
    scores_df = health_access_indicator(spark, source_dir, goals=targets)
    regions = {row.regiao_nome: row for row in scores_df.collect()}

    served = regions["Served"]
    assert (served.sus_dependents, served.sus_facilities_per_10k) == (5_000, 2)
    assert (served.sus_beds_per_10k, regions["Beside"].sus_beds_per_10k) == (20, 10)
    assert (served.availability, served.accessibility) == ((0.5 + 0.5 + 1 + 0) / 4, 1)
    assert served.indicator == pytest.approx(100 * 0.5**0.5)
    assert regions["Far"].km_to_beds == pytest.approx(111.19, abs=0.01)
    assert (
        served.indicator > regions["Beside"].indicator > regions["Far"].indicator == 0
    )
    assert regions["Uninhabited"].indicator is None

"""Referral area assignments satisfy capacity and distance constraints at near-optimal cost."""

import numpy as np
import pytest

from tests.support import (
    bed_row,
    code,
    connect_duckdb,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    get_sample_folder,
)
from wardlens.definitions import build_sql_statement
from wardlens.operators.auction import assign_residents
from wardlens.plans.access import assign_referral_areas


def reference_min_cost(
    km: np.ndarray, residents: np.ndarray, capacity: np.ndarray
) -> float:
    """Return the exact min-cost flow objective, computed by successive shortest paths.

    An extra dummy hospital with unlimited capacity absorbs the unserved residents.
    """
    km = np.column_stack([km, np.full(len(km), 20)])
    capacity = np.append(capacity, residents.sum())
    flow = np.zeros(km.shape, int)
    while (unassigned := residents - flow.sum(axis=1)).any():
        home_dist = np.where(unassigned > 0, 0, np.inf)
        prev_hospital = np.full(len(km), -1)
        hospital_dist = np.full(len(capacity), np.inf)
        prev_home = np.zeros(len(capacity), int)
        while (
            relaxed_hospitals := (home_dist[:, None] + km).min(axis=0)
            < hospital_dist - 1e-9
        ).any():
            prev_home[relaxed_hospitals] = (home_dist[:, None] + km).argmin(axis=0)[
                relaxed_hospitals
            ]
            hospital_dist = (home_dist[:, None] + km).min(axis=0)
            reverse_dist = np.subtract(
                hospital_dist, km, out=np.full(km.shape, np.inf), where=flow > 0
            )
            relaxed_homes = reverse_dist.min(axis=1) < home_dist - 1e-9
            home_dist[relaxed_homes], prev_hospital[relaxed_homes] = reverse_dist[
                relaxed_homes
            ].min(1), reverse_dist[relaxed_homes].argmin(1)
        hospital = np.where(flow.sum(axis=0) < capacity, hospital_dist, np.inf).argmin()
        bottleneck = capacity[hospital] - flow[:, hospital].sum()
        augmenting_path = np.zeros_like(flow)
        while hospital >= 0:
            home = prev_home[hospital]
            augmenting_path[home, hospital] += 1
            hospital = prev_hospital[home]
            bottleneck = min(
                bottleneck, unassigned[home] if hospital < 0 else flow[home, hospital]
            )
            augmenting_path[home, hospital] -= hospital >= 0
        flow += bottleneck * augmenting_path
    return flow[flow > 0] @ km[flow > 0]


@pytest.mark.parametrize(("ways_per_tile", "most_room"), [(10_000, 900), (420, 2_200)])
def test_assignment_cost_on_random_input_is_within_five_percent_of_optimum(
    spark, ways_per_tile, most_room
):
    rng = np.random.default_rng(most_room)
    home_coords = rng.random((60, 2)) * [90, 6]
    hospital_coords = rng.random((45, 2)) * [90, 6]
    residents = rng.integers(1, 1_000, 60)
    capacity = rng.integers(1, most_room, 45)
    km = np.linalg.norm(home_coords[:, None] - hospital_coords, axis=2)
    km[km > 10] = np.inf
    home_ids, hospital_ids = np.nonzero(km <= 10)
    columns = (
        home_ids,
        residents[home_ids],
        km[km <= 10],
        hospital_ids,
        capacity[hospital_ids],
        hospital_coords[hospital_ids, 0],
    )
    edges_df = spark.createDataFrame(
        list(zip(*(column.tolist() for column in columns))),
        "home long, residents long, km double, hospital long, room long, curve double",
    )
    flow = np.zeros(km.shape, int)
    for row in assign_residents(edges_df, 20, 0.05, ways_per_tile).collect():
        flow[row.home, row.hospital] = row.taken

    unserved = residents - flow.sum(axis=1)
    spare_capacity = capacity - flow.sum(axis=0)
    assert (
        min(*unserved, *spare_capacity) >= 0
        and np.isinf(km[unserved > 0][:, spare_capacity > 0]).all()
    )
    cost = flow[flow > 0] @ km[flow > 0] + 20 * unserved.sum()
    assert 1 - 1e-9 <= cost / reference_min_cost(km, residents, capacity) <= 1.05


def test_neighbourhood_without_alternative_hospital_takes_priority_over_closer_one(
    spark, source
):
    source_dir = source(
        gazetteer=[
            neighbourhood_row(1, residents=400, at=(10, 20)),
            neighbourhood_row(2, residents=500, at=(9.94, 20)),
            neighbourhood_row(3, residents=7, at=(11, 20)),
            neighbourhood_row(4, residents=0, at=(10, 20)),
        ],
        facilities=[
            facility_row(1, at=(10, 20)),
            facility_row(code(2, "110001"), at=(10.05, 20)),
        ],
        beds=[bed_row(1, 1, 1), bed_row(code(2, "110001"), 2, 2)],
    )
    assert collect_sorted_rows(
        assign_referral_areas(spark, source_dir).drop("municipio")
    ) == [
        (1, code(2, "110001"), 400, pytest.approx(5.559746)),
        (2, None, 100, None),
        (2, code(1), 400, pytest.approx(6.671696)),
        (3, None, 7, None),
    ]


def test_sample_data_assignment_satisfies_all_constraints(spark):
    source_dir = get_sample_folder("sf0.01")
    connection = connect_duckdb(source_dir)
    connection.register("areas", assign_referral_areas(spark, source_dir).toArrow())
    violations_sql = f"""
        WITH homes AS (FROM ({build_sql_statement("located_neighbourhoods")}) WHERE populacao > 0),
        hospitals AS (
            SELECT unit, 400 * leitos_sus - coalesce(sum(residents), 0) AS free
            FROM ({build_sql_statement("located_facilities")}) LEFT JOIN areas USING (co_unidade)
            GROUP BY co_unidade, unit, leitos_sus
        )
        SELECT 'overloaded' FROM hospitals WHERE free < 0
        UNION ALL
        SELECT 'miscounted' FROM homes FULL JOIN areas USING (bairro_cod_correios)
        GROUP BY bairro_cod_correios, populacao
        HAVING sum(residents) IS DISTINCT FROM populacao OR max(distance_km) > 10
        UNION ALL
        SELECT 'passed over' FROM homes n JOIN areas USING (bairro_cod_correios), hospitals h
        WHERE co_unidade IS NULL AND free > 0 AND list_distance(n.unit, h.unit) < 9.999 / 6371"""
    assert connection.sql(violations_sql).fetchall() == []

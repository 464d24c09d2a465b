"""The approximate jobs stay within their error bounds."""

import pytest

from tests.awkward import make_edge_case_tables
from tests.support import connect_duckdb, get_sample_folder
from wardlens.definitions import build_sql_statement
from wardlens.plans.availability import approx_service_reach
from wardlens.plans.beds import SIZE_QUANTILES, approx_bed_quantiles


def run_reference_sql(folder: str, query_name: str) -> list[tuple]:
    return connect_duckdb(folder).sql(build_sql_statement(query_name)).fetchall()


@pytest.fixture(params=["awkward", "sample"])
def folder(request, source) -> str:
    return (
        get_sample_folder("sf0.1")
        if request.param == "sample"
        else source(**make_edge_case_tables())
    )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_counts = {
        row[:2]: row[2:] for row in run_reference_sql(folder, "exact_service_reach")
    }
    estimates = approx_service_reach(spark, folder).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts.pop(row[:2]), rel=0.05, abs=1)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sizes_by_group = {
        row[:2]: row[2] for row in run_reference_sql(folder, "facility_sizes")
    }
    estimates = approx_bed_quantiles(spark, folder).collect()
    assert len(estimates) == len(sizes_by_group)
    for row in estimates:
        sizes = sizes_by_group.pop(row[:2])
        assert row.facilities == len(sizes)
        for column, quantile in SIZE_QUANTILES.items():
            assert row[column] in sizes
            assert sum(size < row[column] for size in sizes) <= (
                quantile + 0.005
            ) * len(sizes)
            assert sum(size <= row[column] for size in sizes) >= (
                quantile - 0.005
            ) * len(sizes)

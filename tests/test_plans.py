"""Tests for physical plans with automatic broadcast joins disabled and a skewed key."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    accreditation,
    code,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
    correction_rule_row,
    get_sample_folder,
    service,
)
from wardlens.operators import facts
from wardlens.operators.facilities import join_neighbourhoods
from wardlens.operators.joins import with_group_totals
from wardlens.plans import (
    access,
    audits,
    availability,
    beds,
    boundaries,
    cleansing,
    regions,
)
from wardlens.plans.study import Study


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )


@pytest.fixture
def crowded_study(spark, source) -> Study:
    """Return a multi-file study where a third of the facilities share one neighbourhood spelling."""
    for batch in range(8):
        facility_ids = range(900 * batch, 900 * (batch + 1))
        source(
            facilities=[
                facility_row(i, "CNTRO" if i % 3 == 0 else f"B{i}")
                for i in facility_ids
            ]
        )
    return Study(
        spark,
        source(
            rules=[correction_rule_row(1, "CNTRO", "Centro")],
            gazetteer=[neighbourhood_row(1)],
        ),
    )


def test_group_totals_spread_skewed_key_across_tasks(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    totals_df = with_group_totals(df, ["key"], F.count("*").alias("size"))
    skewed_row_count = F.count_if(F.col("size") > 1)
    per_task_df = totals_df.groupBy(F.spark_partition_id()).agg(
        skewed_row_count, F.sum("id")
    )
    assert max(row[1] for row in per_task_df.collect()) <= 20_000 / 4


def test_cleaning_and_neighbourhood_joins_split_skewed_partitions(
    crowded_study, as_if_large
):
    assert "skew=true" in get_final_plan(crowded_study.cleaned)
    registry_df = crowded_study.registry.withColumn(
        "municipio", F.expr("left(co_unidade, 6)")
    )
    assert "skew=true" in get_final_plan(
        join_neighbourhoods(registry_df, crowded_study.neighbourhoods)
    )


def test_region_provider_counts_avoids_forced_broadcasts_and_python_udfs(
    spark, as_if_large
):
    plan = get_final_plan(
        regions.region_provider_counts(spark, get_sample_folder("sf0.001"))
    )
    assert not any(
        node in plan for node in ("Broadcast", "Cartesian", "Python", "Arrow", "md5")
    )


def test_filters_and_projections_are_pushed_down_to_scan(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    source_dir = get_sample_folder("sf0.001")
    city_plan = get_executed_plan(
        cleansing.list_neighbourhoods(spark, source_dir, "431490")
    )
    assert "StringStartsWith(co_unidade,431490)" in city_plan
    assert "ReadSchema: struct<co_unidade:string,no_bairro:string>" in city_plan
    facility_plan = get_executed_plan(beds.lookup_bed_rows(spark, source_dir))
    assert (
        f"EqualTo(co_unidade,{code(1)})" in facility_plan
        and "Exchange" not in facility_plan
    )
    assert "EqualTo(competencia,2024/03)" in get_executed_plan(
        Study(spark, source_dir).capacity
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, as_if_large):
    plan = get_executed_plan(
        availability.underserved_neighbourhoods(spark, get_sample_folder("sf0.001"))
    )
    assert "row_number(), 5, Partial" in plan


@pytest.fixture
def written(monkeypatch) -> list[tuple[DataFrame, str]]:
    """Capture the DataFrame and output path of each subsequent Parquet write."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        writes.append((writer._df, path))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return writes


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (regions.region_provider_counts, "estabelecimentos"),
        (regions.region_provider_profile, "estabelecimentos"),
        (audits.detail_fact_inflation, "estabelecimentos"),
        (boundaries.boundary_vertices, "malhas_regioes"),
        (boundaries.region_adjacency, "malhas_regioes"),
    ],
)
def test_expensive_source_is_scanned_once(spark, configure, written, job, table):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    dfs = [job(spark, get_sample_folder("sf0.001")), *(df for df, _ in written)]
    assert sum(get_executed_plan(df).count(f"/{table}.parquet") for df in dfs) == 1


def test_fan_out_of_facility_with_many_versions_is_spread_across_tasks(
    spark, source, as_if_large
):
    facilities = [
        facility_row(1, f"B{i % 100}", no_fantasia=str(i)) for i in range(3_000)
    ]
    gazetteer = [neighbourhood_row(i, f"B{i}") for i in range(100)]
    capacity_df = Study(
        spark, source(facilities=facilities, gazetteer=gazetteer)
    ).capacity
    rows_per_task = [
        count
        for _, count in capacity_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_task) == 100 * 3_000
        and max(rows_per_task) <= sum(rows_per_task) / 8
    )


def test_site_selection_in_dense_city_does_not_materialize_pairs(
    spark, source, written
):
    locations = [(10 + i // 100 * 2e-5, 20 + i % 100 * 2e-5) for i in range(20_000)]
    source_dir = source(
        gazetteer=[
            neighbourhood_row(i, residents=1, at=location)
            for i, location in enumerate(locations)
        ]
    )
    sites_df = access.site_new_facilities(spark, source_dir)
    assert collect_sorted_rows(sites_df.drop("municipio")) == [(1, 0, 20_000, 0)]
    assert max(spark.read.parquet(path).count() for _, path in written) == 20_000


def test_colocated_hospitals_are_limited_to_two_before_shuffle(spark, written):
    access.hospital_closure_impact(spark, get_sample_folder("sf0.001"))
    assert any("row_number(), 2, Partial" in get_executed_plan(df) for df, _ in written)


def test_detail_facts_join_bucketed_parents_without_reshuffling_them(
    spark, source, as_if_large
):
    """A third of the capacity rows belong to one facility."""
    capacity_df = spark.range(9_000).selectExpr(
        "string(id) AS id",
        "format_string('431490%07d', if(id % 3 = 0, 0, id)) AS codigo_unidade",
        "if(id % 3 = 0, 3000, 1) AS registry_rows",
    )
    parents = facts.bucket_parents(capacity_df)
    bucket_counts_df = parents.rows.groupBy(F.input_file_name()).count()
    assert max(count for _, count in bucket_counts_df.collect()) <= 9_000 / 16

    detail_tables = {
        "services": [service(0), service(1)],
        "accreditations": [accreditation(0)] * 2,
    }
    study = Study(spark, source(**detail_tables))
    for detail_df, expected_count in (
        (study.services, 3_001),
        (study.accreditations, 3_000),
    ):
        joined_df = facts.attach_parent_fact(detail_df, parents)
        plan = get_final_plan(joined_df)
        shuffles = [
            line for line in plan.splitlines() if "Exchange" in line and "lane#" in line
        ]
        assert (
            "Bucketed: true" in plan
            and len(shuffles) == 1
            and joined_df.count() == expected_count
        )

"""Tests for general-purpose operators and integrity checks."""

import itertools
import random

from pyspark.sql import functions as F

from tests.support import bed_row, code, facility_row, collect_sorted_rows
from wardlens.operators import beds, checks, joins, relational
from wardlens.operators.running import running_total
from wardlens.plans.study import Study


def make_string_df(spark, values, column="v"):
    return spark.createDataFrame([(value,) for value in values], f"{column} string")


def test_filter_nonblank_drops_only_nulls_and_empty_strings(spark):
    nonblank_df = relational.filter_nonblank(
        make_string_df(spark, [None, "", " ", "A"]), "v"
    )
    assert collect_sorted_rows(nonblank_df) == [(" ",), ("A",)]


def test_deduplication_and_join_ignore_case_but_not_accents(spark):
    df = make_string_df(spark, ["são", "SÃO", "SAO", "SAO"])
    assert collect_sorted_rows(relational.deduplicate_members(df, ["v"])) == [
        ("SAO",),
        ("SÃO",),
    ]
    assert relational.deduplicate_members(df, ["v"], fold_case=False).count() == 3
    joined_df = joins.join_case_insensitive(
        df, make_string_df(spark, ["São"], "name"), "v", "name"
    )
    assert collect_sorted_rows(joined_df) == [("SÃO", "São"), ("são", "São")]


def test_lookup_does_not_match_null_keys(spark):
    lookup_df = make_string_df(spark, ["a", None]).withColumn("found", F.lit(True))
    joined_df = joins.lookup(make_string_df(spark, ["a", "", None]), lookup_df, ["v"])
    assert collect_sorted_rows(joined_df) == [(None, None), ("", None), ("a", True)]


def test_reports_sort_by_code_point_with_nulls_last(spark):
    report_df = relational.sort_report(
        make_string_df(spark, [None, "a", "Á", "Z", ""]), ["v"]
    )
    assert [row.v for row in report_df.collect()] == ["", "Z", "a", "Á", None]


def test_repeat_rows_spreads_skewed_row_across_partitions(spark):
    hot_count = 10 * relational.COPIES_PER_CHUNK + 1
    df = spark.createDataFrame(
        [("none", 0), ("one", 1), ("hot", hot_count)], "v string, n long"
    )
    repeated_df = relational.repeat_rows(df, "n").withColumn(
        "task", F.spark_partition_id()
    )
    summary_df = repeated_df.groupBy("v").agg(
        F.count("*"),
        F.count_distinct("copy"),
        F.max("copy"),
        F.count_distinct("task") > 2,
    )
    assert collect_sorted_rows(summary_df) == [
        ("hot", hot_count, hot_count, hot_count, True),
        ("one", 1, 1, 1, False),
    ]


def test_running_total_carries_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaabc"), rng.randrange(3), i, rng.randrange(9))
        for i in range(900)
    ]
    expected = []
    for _, group_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        group_rows = list(group_rows)
        prefix_sums = [0, *itertools.accumulate(row[3] for row in group_rows)]
        expected += [
            (*row, prefix_sum, prefix_sums[-1])
            for row, prefix_sum in zip(group_rows, prefix_sums)
        ]
    df = spark.createDataFrame(rows, "g string, tied int, id int, amount int")
    assert (
        collect_sorted_rows(running_total(df, ["g"], ["tied", "id"], F.col("amount")))
        == expected
    )


def test_only_left_join_keeps_facility_without_beds(spark, source):
    reports = [bed_row(1, 10, 4), bed_row(1, 5, None), bed_row(2, 7, 7, "2024/02")]
    study = Study(
        spark, source(facilities=[facility_row(1), facility_row(2)], beds=reports)
    )
    facilities_df = study.registry.select("co_unidade")
    columns = ("co_unidade", "leitos", "leitos_sus")
    left_join_df = beds.join_period_left(facilities_df, study.beds, ["2024/03"])
    assert collect_sorted_rows(left_join_df, *columns) == [
        (code(1), 15, 4),
        (code(2), None, None),
    ]
    inner_join_df = beds.join_period_inner(facilities_df, study.beds, "2024/03")
    assert collect_sorted_rows(inner_join_df, *columns) == [(code(1), 15, 4)]
    assert collect_sorted_rows(
        beds.facility_bed_total(study.beds, code(1), "2024/03")
    ) == collect_sorted_rows(inner_join_df)
    assert beds.facility_bed_total(study.beds, code(2), "2024/03").isEmpty()


def test_key_checks_find_duplicates_nulls_and_orphans(spark):
    df = make_string_df(spark, ["known", "twice", "twice", None])
    assert collect_sorted_rows(checks.check_primary_key(df, ["v"])) == [
        (None, 1, True),
        ("twice", 2, False),
    ]
    parent_df = make_string_df(spark, ["known", "known"])
    assert collect_sorted_rows(checks.check_foreign_key(df, parent_df, ["v"])) == [
        ("twice", 2)
    ]


def test_column_checks_count_missing_and_uncastable_values(spark):
    df = make_string_df(spark, ["12", "x", " ", "", None])
    assert collect_sorted_rows(checks.check_not_null(df, ["v"])) == [("v", 5, 1, 1)]
    type_checks = {"v": F.col("v").try_cast("int").isNotNull()}
    assert collect_sorted_rows(checks.check_column_types(df, type_checks)) == [
        ("v", 4, 3, "")
    ]

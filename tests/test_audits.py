"""Tests for audit and rule suggestion behaviour not covered by the reference SQL."""

import random
from statistics import median

from pyspark.sql import functions as F

from tests.awkward import make_edge_case_tables
from tests.support import (
    bed_row,
    code,
    facility_row,
    neighbourhood_row,
    collect_sorted_rows,
)
from wardlens.operators.beds import with_median_beds
from wardlens.plans import audits, cleansing
from wardlens.sources.store import Store


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_dropped_rows_are_quarantined_with_their_outcome(spark, source, output):
    tables = make_edge_case_tables()
    summary_df = audits.capacity_load_dropouts(spark, source(**tables), output)
    counts = dict(
        collect_sorted_rows(summary_df.groupBy("outcome").agg(F.sum("row_count")))
    )
    assert len(counts) == 8
    assert sum(counts.values()) == len(tables["facilities"])
    del counts["loaded"]
    quarantine_df = Store(spark, output).read(audits.QUARANTINE_TABLE)
    assert dict(collect_sorted_rows(quarantine_df.groupBy("outcome").count())) == counts


def test_coordinate_audit_classifies_raw_coordinates(spark, source):
    folder = source(
        gazetteer=[
            neighbourhood_row(1, at=(19.4, -99.1)),
            neighbourhood_row(2, "Ilha", at=(21, -99.1)),
        ],
        facilities=[
            facility_row(0, at=(19.41, -99.1)),
            facility_row(1, at=(-99.1, 19.4)),
            facility_row(2, at=(194, -991)),
            facility_row(3, at=(21, -99.1)),
            facility_row(4, "Nowhere", (21, -99.1)),
            facility_row(5, "Nowhere", (21, 99.1)),
            facility_row(6, at=(0, 0)),
            facility_row(code(7, "990001"), at=(5, 5)),
        ],
    )
    findings_df = audits.audit_coordinates(spark, folder).selectExpr(
        "int(right(co_unidade, 1))", "finding", "double(latitude)", "double(longitude)"
    )
    assert collect_sorted_rows(findings_df) == [
        (1, "swapped", 19.4, -99.1),
        (2, "out_of_range", None, None),
        (3, "misplaced", None, None),
        (5, "wrong_sign", 21, -99.1),
        (6, "missing", None, None),
        (7, "unchecked", None, None),
    ]


def test_timestamp_ties_are_broken_by_greatest_values_in_column_order(spark, source):
    versions = [
        facility_row(1, sent=None, co_cnes="9", no_fantasia="undated"),
        facility_row(1, co_cnes=None, no_fantasia="zzz"),
        facility_row(1, co_cnes="1", no_fantasia="Z"),
        facility_row(1, co_cnes="1", no_fantasia="a"),
    ]
    current_df = cleansing.current_facilities(spark, source(facilities=versions))
    assert collect_sorted_rows(current_df, "no_fantasia") == [("a",)]


def test_bed_count_audit_applies_corrections_and_compares_with_other_months(
    spark, source
):
    beds = [
        *[bed_row(1, 4, 4, "2024/01")] * 2,
        bed_row(1, 9_999, 0, "2024/02"),
        bed_row(1, 5, 0, "2024/02", sent="2024-05-01"),
        bed_row(1, 46, 50, "2024/03"),
        bed_row(1, -1, None, "2024/04"),
        bed_row(1, 0, 1, kind="02"),
        bed_row(2, 3, 0, "2024/01"),
        bed_row(2, 30, 0, "2024/02"),
        bed_row(3, -1, 0, "2024/13"),
        bed_row(3, -1, 0, kind=None),
    ]
    assert collect_sorted_rows(audits.audit_bed_counts(spark, source(beds=beds))) == [
        (code(1), "2024/03", "01", "spike", 46, 50, 4.5),
        (code(1), "2024/03", "01", "sus_exceeds_total", 46, 50, 4.5),
        (code(1), "2024/03", "02", "sus_exceeds_total", 0, 1, None),
        (code(1), "2024/04", "01", "missing", -1, None, 5),
        (code(1), "2024/04", "01", "negative", -1, None, 5),
    ]


def test_median_beds_uses_positive_counts_from_all_other_months(spark):
    rng = random.Random(0)
    choices = [None, -2, 0, 1, 1, 2, 3, 5, 8, 2**31 - 1]
    series = [rng.choices(choices, k=rng.randint(1, 8)) for _ in range(300)]
    expected = []
    for facility_id, counts in enumerate(series):
        for month, count in enumerate(counts):
            other_counts = [
                c for c in counts[:month] + counts[month + 1 :] if c and c > 0
            ]
            expected.append(
                (
                    facility_id,
                    month,
                    1,
                    count,
                    median(other_counts) if other_counts else None,
                )
            )
    schema = "co_unidade int, competencia int, co_leito int, qt_exist int"
    counts = spark.createDataFrame([row[:-1] for row in expected], schema)
    assert collect_sorted_rows(with_median_beds(counts)) == expected

"""Tests for column expressions."""

import uuid
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_utc_timestamp
from wardlens.functions import codes, labels, measures, months
from wardlens.functions.constraints import Constraints
from wardlens.functions.keys import surrogate_key


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_is_yes_requires_exact_match(evaluate):
    flags = ["Sim", "sim", "Sim ", "Não", None]
    assert evaluate(labels.is_yes("v"), flags) == [True, False, False, False, False]


def test_recode_unknown_supports_ordering_and_equality_operators(evaluate):
    values = ["CARDIO", "NEURO", "NÃO ACHOU", "UTI", None]
    unknown = labels.UNKNOWN
    assert evaluate(labels.recode_unknown("v"), values) == [
        unknown,
        unknown,
        *values[2:],
    ]
    assert evaluate(labels.recode_unknown("v", "="), values) == [
        *values[:2],
        unknown,
        *values[3:],
    ]
    with pytest.raises(ValueError):
        labels.recode_unknown("v", ">")


def test_rejects_malformed_months(evaluate):
    malformed = [
        "2024/13",
        "2024/00",
        "2024/3",
        "2024/03\n",
        " 2024/03",
        "２０２４/03",
        "",
    ]
    assert not any(evaluate(months.is_valid_month("v"), malformed))
    for month in malformed:
        with pytest.raises(ValueError):
            months.parse_month(month)


def test_month_index_round_trips(evaluate):
    values = ["0000/01", "2023/12", "2024/01", "9999/12"]
    assert evaluate(months.month_index("v"), values) == [
        months.index_of(v) for v in values
    ]
    assert evaluate(
        months.format_month_index(months.month_index("v")), [*values, None]
    ) == [*values, None]
    assert months.previous_month("2024/01") == "2023/12"


def test_to_utc_date_ignores_session_time_zone(evaluate, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        parse_utc_timestamp("2024-03-31T23:59:59.999"),
        parse_utc_timestamp("1969-12-31T23:59:59.5"),
    ]
    dates = evaluate(months.to_utc_date("v"), timestamps, "timestamp")
    assert dates == [date(2024, 3, 31), date(1969, 12, 31)]


def test_surrogate_keys_avoid_concatenation_collisions(spark):
    values = [None, "", "a", "|", "|,", "|-", ",", "-", "a|", "|a", "||"]
    df = spark.createDataFrame(
        [(a, b) for a in values for b in values], "a string, b string"
    )
    keys = [row[0] for row in df.select(surrogate_key("t", "a", "b")).collect()]
    assert len(set(keys)) == len(values) ** 2
    assert all(
        str(uuid.UUID(key)) == key and uuid.UUID(key).version == 3 for key in keys
    )
    repartitioned_df = df.repartition(5).select(surrogate_key("t", "a", "b"))
    assert {row[0] for row in repartitioned_df.collect()} == set(keys)


def test_constraints_report_violation_and_ignore_trailing_spaces(evaluate):
    violation = F.expr(Constraints(required=("v",), lengths={"v": 2}).breach())
    expected = [None, None, "v is longer than 2", "v is missing"]
    assert evaluate(violation, ["ãé", "ab   ", " ab", None]) == expected


def test_exact_mean_of_decimals_preserves_precision(evaluate):
    values = [Decimal(1), Decimal(1), Decimal(2), None]
    assert evaluate(measures.exact_mean("v"), values, "decimal(18,2)") == [4 / 3]


def test_bucket_assignment_matches_between_spark_and_python(evaluate):
    values = ["4314900000001", "431490", "110001", ""]
    assert evaluate(codes.municipality_bucket("v"), values) == list(
        map(codes.bucket_name, values)
    )

"""Sums, means and rates with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import ColumnLike, as_column

RESIDENTS_PER_RATE = 10_000


def zero_if_null(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_positive(column: ColumnLike) -> Column:
    """Sum the positive values in a group, returning 0 if there are none."""
    return F.sum(F.greatest(column, F.lit(0)))


def exact_mean(value: ColumnLike) -> Column:
    """Average a decimal column as a double, since ``avg`` would round to a few decimal places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def safe_divide(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return the quotient as a double, or null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator).cast("double") / denominator)


def per_10k(amount: ColumnLike, population: ColumnLike = "populacao") -> Column:
    """Return the rate per 10,000 residents, or null unless the population is positive."""
    return safe_divide(as_column(amount) * float(RESIDENTS_PER_RATE), population)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]

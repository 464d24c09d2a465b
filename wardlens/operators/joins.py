"""Join helpers that handle skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate maximum number of intervals a row is compared with in each ``lookup_interval`` join.
INTERVALS_PER_PAGE = 256


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join in a way that lets adaptive query execution split skewed keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. With plain
    equality, a table that was just grouped by the join keys reuses that partitioning instead, and
    all rows for a hot key end up in one task. Null-safe equality forces a separate shuffle for the
    join, and adds no cost when the table is small enough to broadcast. Null keys are dropped from
    the table, so they never match, as in a regular equi-join.
    """
    key_aliases = {key: f"_{key}" for key in on}
    right = table.dropna(subset=list(on)).withColumnsRenamed(key_aliases)
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(right, condition, how).drop(*key_aliases.values())


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side of the table's next join is broadcast.

    The planner estimates a side's size from its compressed source files and ignores ``explode``,
    so it could otherwise collect a side a hundred times its estimated size on the driver.
    """
    return table.hint("merge")


def lookup_interval(
    rows: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    position: str,
    max_length: int,
) -> DataFrame:
    """Add the ``found`` value of the interval containing each row's position, or null if none does.

    Intervals cover [``first``, ``end``), are at most ``max_length`` long, and must not overlap for
    the same ``on`` keys, which are compared null-safely. This is a binned range join: intervals are
    grouped into length classes, and each is assigned to one or two bins (pages) whose size is a
    fixed multiple of its class's minimum length. A row is compared only with its own bin in each
    class. That takes one stateless join per class, however many intervals a key has.
    """
    match_columns, min_length = [], 1
    while min_length <= max_length or not match_columns:
        page_size, interval_col = (
            min_length * INTERVALS_PER_PAGE,
            f"_interval_{min_length}",
        )
        binned = intervals.filter(
            f"end - first BETWEEN {min_length} AND {page_size - 1}"
        ).selectExpr(
            f"struct(*) AS {interval_col}",
            f"explode(sequence(first DIV {page_size}, (end - 1) DIV {page_size})) AS _page",
        )
        conditions = [f"{key} <=> {interval_col}.{key}" for key in on] + [
            f"{position} DIV {page_size} = _page",
            f"{position} >= {interval_col}.first AND {position} < {interval_col}.end",
        ]
        rows = rows.join(binned, F.expr(" AND ".join(conditions)), "left").drop("_page")
        match_columns, min_length = [*match_columns, interval_col], page_size
    return rows.withColumn(
        "found", F.coalesce(*(f"{name}.found" for name in match_columns))
    ).drop(*match_columns)


def with_group_totals(
    rows: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window, which would put each group in one task."""
    return lookup(rows, rows.groupBy(*group_keys).agg(*aggregates), group_keys)


def join_case_insensitive(
    rows: DataFrame,
    members: DataFrame,
    column: str,
    member_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a dimension on a string column, ignoring case but not accents or whitespace."""
    return lookup(
        rows.withColumn("folded", F.lower(column)),
        members.withColumn("folded", F.lower(member_column)),
        ["folded"],
        how,
    ).drop("folded")


def lookup_dimensions(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Star-join a fact to its dimensions by foreign key, dropping unmatched fact rows."""
    for foreign_key, dimension in dimensions.items():
        fact = fact.join(dimension.withColumnRenamed("id", foreign_key), foreign_key)
    return fact

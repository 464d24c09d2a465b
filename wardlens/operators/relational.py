"""Projection, filtering, deduplication and sorting helpers for the loads and reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.labels import YES, is_yes

COPIES_PER_CHUNK = 10_000


def project_columns(
    df: DataFrame,
    column_mapping: Mapping[str, str],
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Select each source column under its new name, followed by computed or constant columns."""
    return df.select(
        *(F.expr(f"{source} AS {name}") for name, source in column_mapping.items()),
        *(value.alias(name) for name, value in (extra_columns or {}).items()),
    )


def filter_nonblank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or empty. Whitespace-only values are kept."""
    return df.filter(F.col(column) != "")


def filter_municipality(
    df: DataFrame, municipality: str | None, column: str | None = None
) -> DataFrame:
    """Keep one municipality's rows, or all rows if none is given.

    Matches the municipality code against ``column`` if given, otherwise against the prefix of the
    facility code.
    """
    if municipality is None:
        return df
    if column is None:
        return df.filter(F.col("co_unidade").startswith(municipality))
    return df.filter(F.col(column) == municipality)


def decode_flags(
    df: DataFrame, flag_columns: Iterable[str], true_value: str = YES
) -> DataFrame:
    """Convert text flags to non-null booleans."""
    return df.withColumns({flag: is_yes(flag, true_value) for flag in flag_columns})


def deduplicate_members(
    df: DataFrame, columns: Sequence[str], fold_case: bool = True
) -> DataFrame:
    """Deduplicate ``columns``. With ``fold_case``, keep the case variant that sorts first."""
    distinct_df = df.select(*columns).distinct()
    if not fold_case:
        return distinct_df
    # With a plain ``min``, the optimiser would drop the cheap ``distinct`` and sort every row.
    return (
        distinct_df.groupBy(*(F.lower(column) for column in columns))
        .agg(*(F.min_by(column, column).alias(column) for column in columns))
        .select(*columns)
    )


def get_top_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-ranked row per key, with nulls ranked lowest.

    Map-side partial aggregation keeps skewed keys from becoming a bottleneck. Because it is a
    maximum, the selected row is unaffected by duplicates, input order or batching.
    """
    top_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by)).alias("winner"), *aggregates
    )
    return top_rows.select("*", "winner.*").drop("winner")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition, by ``keys`` if given, before a step with high fan-out or per-row cost.

    The partition count is explicit because adaptive query execution would see the small shuffle
    size and coalesce the work into a handful of tasks.
    """
    # Repeating a key stops Spark from eliminating this shuffle after a groupBy on the same keys.
    return df.repartition(get_shuffle_partitions(df), *keys, *keys[:1])


def repeat_rows(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
    """Repeat each row the number of times in ``count_column``, numbering the copies in ``copy``.

    Each row is first split into chunks that are distributed across all partitions, so a row with
    millions of copies is not exploded by a single task. Passing the ``keys`` that identify a row
    lets the optimiser prune unused columns.
    """
    chunks = df.filter(f"{count_column} > 0").selectExpr(
        "*", f"explode(sequence(1L, {count_column}, {COPIES_PER_CHUNK}L)) AS first_copy"
    )
    last_copy = f"least(first_copy + {COPIES_PER_CHUNK - 1}, {count_column})"
    return (
        spread(chunks, *(keys or df.columns), "first_copy")
        .selectExpr("*", f"explode(sequence(first_copy, {last_copy})) AS copy")
        .drop("first_copy", count_column)
    )


def sort_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report by ascending keys, in code-point order and with nulls last."""
    return report.orderBy(*(F.asc_nulls_last(key) for key in keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    result, *others = dfs
    for other in others:
        result = result.unionByName(other)
    return result

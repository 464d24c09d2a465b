"""Running totals for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize


def range_partition(
    df: DataFrame, order_cols: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Range-partition by ``order_cols``, adding the partition ID ``_range`` and ``extra_cols``.

    Partitions are roughly equal in size. Their bounds are sampled, so the result is materialized
    to keep them stable.
    """
    added_cols = {"_range": F.spark_partition_id(), **extra_cols}
    return materialize(df.repartitionByRange(*order_cols).withColumns(added_cols))


def running_total(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the group's preceding rows, and its ``total``.

    A plain window would sort each group in a single task. Instead, rows are split into range
    partitions of roughly equal size, regardless of group boundaries. Each partition is summed
    independently and then offset by the totals of the preceding partitions. The group columns must
    not be null, and ``order_cols`` must order each group without ties.
    """
    partitioned_df = range_partition(df, [*group_cols, *order_cols], _amount=amount)
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(F.sum("_amount").alias("_part"))
        .select(
            *group_cols,
            "_range",
            (
                F.sum("_part").over(group_window.orderBy("_range")) - F.col("_part")
            ).alias("before"),
            F.sum("_part").over(group_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, "_range").orderBy(*order_cols)
    cumulative_sum = F.sum("_amount").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets, [*group_cols, "_range"])
        .withColumn("before", F.col("before") + cumulative_sum - F.col("_amount"))
        .drop("_range", "_amount")
    )


def with_next_value(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``following``, the ``value_col`` of the group's next row, or null for its last row.

    Like :func:`running_total`, this works per range partition. The group columns and ``value_col``
    must not be null.
    """
    partitioned_df = range_partition(df, [*group_cols, *order_cols])
    partition_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols).orderBy("_range")
    next_partition_values = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.min_by(value_col, F.struct(*order_cols)).alias("_opening"))
        .select(
            *partition_keys, F.lead("_opening").over(group_window).alias("following")
        )
        .filter("following IS NOT NULL")
    )
    next_in_partition = F.lead(value_col).over(
        Window.partitionBy(*partition_keys).orderBy(*order_cols)
    )
    return (
        partitioned_df.join(next_partition_values, partition_keys, "left")
        .withColumn("following", F.coalesce(next_in_partition, "following"))
        .drop("_range")
    )

"""Detects changes between table snapshots by content hash, without relying on timestamps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.operators.relational import union_all


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark skips nulls, so null flags are hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
    )


def checksum(digest: Column) -> Column:
    """Return the exact sum of digests, which ignores row order but is sensitive to duplicates."""
    return F.sum(digest.cast("decimal(20,0)"))


def find_changed_facilities(
    previous: Sequence[DataFrame], current: DataFrame
) -> DataFrame:
    """Return each ``co_unidade`` whose ``digest`` values differ from any previous snapshot.

    ``outcome`` is ``removed`` if it has no current rows, ``added`` if it had no previous rows, and
    ``updated`` otherwise. Each task pre-aggregates a facility to a count and sum before the shuffle.
    """
    snapshots = [current, *previous]
    combined = union_all(
        snapshot.selectExpr("co_unidade", "digest", f"{index} AS state")
        for index, snapshot in enumerate(snapshots)
    )
    digests = [
        F.when(F.col("state") == index, F.col("digest"))
        for index in range(len(snapshots))
    ]
    summaries = [
        F.struct(F.count(digest).alias("rows"), checksum(digest)) for digest in digests
    ]
    return (
        combined.filter("co_unidade IS NOT NULL")
        .groupBy("co_unidade")
        .agg(summaries[0].alias("now"), F.array(*summaries[1:]).alias("earlier"))
        .filter("exists(earlier, state -> NOT state <=> now)")
        .selectExpr(
            "co_unidade",
            """CASE
                WHEN now.rows = 0 THEN 'removed'
                WHEN array_max(earlier.rows) = 0 THEN 'added'
                ELSE 'updated'
            END AS outcome""",
        )
    )


def find_differing_keys(
    left: DataFrame, right: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return each ``key`` for which the tables differ in ``columns``, weighting rows by ``copies``.

    Equal rows cancel out in a signed count and sum, so even a key with millions of rows shuffles
    only one row per task.
    """
    digest = row_hash(columns).cast("decimal(19,0)").alias("digest")
    signed = union_all(
        df.select(key, digest, (F.col("copies").cast("long") * sign).alias("copies"))
        for df, sign in ((left, 1), (right, -1))
    )
    differs = "sum(copies) != 0 OR sum(digest * copies) != 0 AS differs"
    return signed.groupBy(key).agg(F.expr(differs)).filter("differs").select(key)

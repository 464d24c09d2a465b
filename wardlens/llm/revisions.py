"""Compares each document's fingerprint with those of its edited text and the next document.

The two similarities measure how well fingerprints distinguish revisions from unrelated documents in
a given corpus. Only built-in Spark functions are used, and the texts are shuffled once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardlens.llm.winnowing import format_fingerprints, jaccard_similarity, winnow
from wardlens.operators.relational import get_shuffle_partitions, spread

RANGES_PER_TASK = 8


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with the ``next_text`` in id order, wrapping at the end.

    A null text is treated as empty. Null ids sort last, and rows with the same id are ordered by
    text hash. Other input columns are dropped. Rows flagged ``guest`` are copies of range boundary
    rows, which :func:`compare_revisions` needs and then filters out.
    """
    return _partition_by_id_range(docs).withColumn(
        "next_text", F.lead("text").over(_range_window())
    )


def compare_revisions(df: DataFrame) -> DataFrame:
    """Fingerprint and compare the original and edited text of each document.

    Expects the output of :func:`with_next_text` plus an ``edited`` column. ``near_edited`` and
    ``near_next`` are the Jaccard similarities of the document's fingerprint to those of the edited
    text and the next document. Empty input returns no rows. A very long text needs about 30 times
    its size in task memory.
    """
    return (
        df.select(
            *("range", "guest", "key", "doc_id"),
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            winnow(F.col("text")).alias("marks"),
            winnow(F.col("edited")).alias("edited_marks"),
        )
        .withColumn("next_marks", F.lead("marks").over(_range_window()))
        .filter("NOT guest")
        .select(
            *("doc_id", "n_chars", "edited_sha256"),
            format_fingerprints(F.col("marks")).alias("fingerprint"),
            format_fingerprints(F.col("edited_marks")).alias("edited_fingerprint"),
            jaccard_similarity(F.col("marks"), F.col("edited_marks")).alias(
                "near_edited"
            ),
            jaccard_similarity(F.col("marks"), F.col("next_marks")).alias("near_next"),
        )
    )


def _range_window() -> WindowSpec:
    return Window.partitionBy("range").orderBy("guest", "key")


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Range-partition documents by id, copying each range's first row into the previous range.

    The copies are flagged ``guest``. Every document's successor is then in the same range, so the
    texts are shuffled only once.
    """
    unsigned_id = F.col("doc_id").cast("long").bitwiseXOR(-(1 << 63))
    sort_key = F.concat(
        F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("null")),
        F.hex(F.xxhash64("text")),
    )
    keyed_df = (
        docs.select("doc_id", "text").fillna({"text": ""}).withColumn("key", sort_key)
    )
    lower_bounds = sorted(
        min_key
        for _, min_key in keyed_df.select("key")
        .repartitionByRange(RANGES_PER_TASK * get_shuffle_partitions(docs), "key")
        .groupBy(F.spark_partition_id())
        .agg(F.min("key"))
        .collect()
    ) or [""]
    primary = F.struct(F.col("range"), F.lit(False).alias("guest"))
    previous_range = F.pmod(F.col("range") - 1, len(lower_bounds))
    replica = F.struct(previous_range.alias("range"), F.lit(True).alias("guest"))
    assignments = F.when(
        F.col("key").isin(lower_bounds), F.array(primary, replica)
    ).otherwise(F.array(primary))
    assigned_df = keyed_df.withColumn(
        "range", _binary_search_floor(lower_bounds, F.col("key"))
    )
    return spread(
        assigned_df.select("doc_id", "text", "key", F.inline(assignments)), "range"
    )


def _binary_search_floor(bounds: list[str], key: Column) -> Column:
    """Return the index of the last bound <= ``key``, by binary search over ascending bounds."""
    bounds_array = F.split(F.lit(",".join(bounds)), ",")
    steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds_array, idx + step) <= key, idx + step
        ).otherwise(idx),
    )

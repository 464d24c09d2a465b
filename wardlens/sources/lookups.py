"""Parquet write options and key filters for point lookups that avoid full table scans.

Rows are hash-partitioned into files by key and sorted within each file. Min/max statistics then
prune all but one row group per file, and Bloom filters prune that row group in every file except
the one containing the key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.scratch import materialize

ROW_GROUP_BYTES = 16 << 20
# Maximum number of keys pushed down as an IN filter. More would hit most row groups anyway.
MAX_IN_LIST_KEYS = 500
# Larger key sets use a semi join, prefiltered by a Bloom filter of at most this many 64-bit words.
BLOOM_FILTER_WORDS = 1 << 18


def get_lookup_write_options(key_col: str) -> dict[str, str]:
    """Return Parquet options for small row groups with adaptive Bloom filters on ``key_col``."""
    return {
        # Most of the data is hex-encoded keys, which Snappy cannot compress.
        "compression": "zstd",
        "parquet.block.size": str(ROW_GROUP_BYTES),
        f"parquet.bloom.filter.enabled#{key_col}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


class Keys:
    """The non-null keys of a single-column DataFrame, used to filter larger tables.

    The DataFrame may be re-evaluated on every :meth:`pick` call, so it should be materialized.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys.toDF("_key").dropna()
        key_values = [
            key for (key,) in self._keys.distinct().take(MAX_IN_LIST_KEYS + 1)
        ]
        self._is_listed = (
            F.col("_key").isin(key_values)
            if len(key_values) <= MAX_IN_LIST_KEYS
            else None
        )

    def pick(self, df: DataFrame, key_col: str) -> DataFrame:
        """Filter ``df`` to the rows whose ``key_col`` is in the key set."""
        keyed_df = df.withColumn("_key", F.col(key_col))
        if self._is_listed is None:
            return (
                self._likely(keyed_df)
                .join(self._keys, "_key", "left_semi")
                .drop("_key")
            )
        return keyed_df.filter(self._is_listed).drop("_key")

    def _likely(self, keyed_df: DataFrame) -> DataFrame:
        """Prefilter rows with a broadcast Bloom filter, without a shuffle; may keep false positives."""
        word_index = f"xxhash64(_key) & {BLOOM_FILTER_WORDS - 1}"
        bit_positions = (
            f"int(shiftright(xxhash64(_key), {shift}) & 63)" for shift in (40, 48, 56)
        )
        mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        bloom_df = (
            self._keys.groupBy(F.expr(word_index))
            .agg(F.bit_or(F.expr(mask)))
            .toDF("_word", "_bits")
        )
        might_contain = F.expr(f"({word_index}) = _word AND (({mask}) & ~_bits) = 0")
        return keyed_df.join(F.broadcast(bloom_df), might_contain, "left_semi")

    def follow(self, df: DataFrame, key_col: str) -> "Keys":
        """Return the ``id`` values of the rows matched by :meth:`pick`, to filter child tables."""
        return Keys(materialize(self.pick(df, key_col).select("id")))


class EveryKey:
    """A no-op substitute for :class:`Keys`, used when no rows can be pruned."""

    def pick(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return ``df`` unfiltered."""
        return df

    def follow(self, df: DataFrame, key_col: str) -> "EveryKey":
        """Return this filter, which matches every ``id``."""
        return self

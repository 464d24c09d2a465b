"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.sources.shipping import ship_library

SLICE_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library, run ``func`` via ``mapInArrow`` and release unused memory per task."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``func`` to chunks of texts, treating nulls as empty."""
    ship_library(spark)

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk].fill_null("")) for chunk in slices(byte_lengths(texts))
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return lambda text: F.arrow_udf(apply, return_type)(F.make_valid_utf8(text))


def sanitize_text(column: str = "text") -> Column:
    """Coerce a text column to valid UTF-8 and replace nulls with empty strings, as tasks expect."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)


def slices(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split items into contiguous slices, each under ``max_bytes`` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Batches:
    """Split record batches so that each holds at most about ``max_bytes`` of ``text``."""
    for batch in batches:
        if batch.num_rows:
            yield from (
                batch[chunk] for chunk in slices(byte_lengths(batch["text"]), max_bytes)
            )


class GroupBatcher:
    """Rebatches rows sorted by an integer ``key`` into about ``target_bytes`` of ``text`` each.

    Rows with the same key are never split across batches. Unlike a grouped map, this passes
    thousands of small groups in a single call.
    """

    def __init__(self, key: str, target_bytes: int = SLICE_BYTES):
        self._key, self._limit = key, target_bytes
        self._held: list[pa.RecordBatch] = []
        self._size = 0

    def add(self, rows: pa.RecordBatch) -> Batches:
        """Buffer the rows and yield any completed batches."""
        for batch in slice_text_batches([rows], self._limit // 4 + 1):
            if self._size >= self._limit:
                last_key = self._held[-1][self._key][-1].as_py()
                split_index = int(
                    np.searchsorted(np.asarray(batch[self._key]), last_key, "right")
                )
                if split_index < batch.num_rows:
                    self._held.append(batch[:split_index])
                    yield from self.finish()
                    batch = batch[split_index:]
            self._held.append(batch)
            self._size += int(byte_lengths(batch["text"]).sum()) + batch.num_rows

    def finish(self) -> Batches:
        """Flush any buffered rows as a single batch."""
        buffered, self._held, self._size = self._held, [], 0
        if buffered:
            yield pa.concat_batches(buffered)

    def regroup(self, batches: Iterable[pa.RecordBatch]) -> Batches:
        """Rebatch all the input, flushing the buffer at the end."""
        for batch in batches:
            yield from self.add(batch)
        yield from self.finish()

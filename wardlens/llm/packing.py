"""Packs tokenised documents into fixed-size training sequences with little padding.

:func:`split_into_pieces` tokenises and splits the documents, :func:`place_pieces` assigns each
piece to a sequence, and :func:`assemble_sequences` builds the sequences. Only the length histogram
is collected to the driver.
"""

import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import to_binary_array, concat_ranges
from wardlens.llm.pack_plan import PackingPattern, plan_packing
from wardlens.llm.tokenization import ENCODED_BYTES, encoder_for, broadcast_tokenizer
from wardlens.llm.workers import Batches, map_batches, slice_text_batches, sanitize_text
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize

CONTEXT_WINDOW = 4096

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "at",
)


def split_into_pieces(
    docs_df: DataFrame, tokenizer: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into pieces of up to ``window`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32);
    other columns are dropped. A null or empty text yields only ``end_id``. Each row is treated as a
    separate document, even if its id is null or duplicated. Empty input returns no rows. A task
    needs memory for a few dozen times the size of its longest text.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs_df.sparkSession, tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches, ENCODED_BYTES):
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(
                batch["text"], end_id
            )
            token_counts = np.diff(offsets)
            piece_counts = -(-token_counts // window)
            doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
            starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * window
            piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": token_counts[doc_indices],
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), piece_offsets
                    ),
                }
            )

    return map_batches(
        docs_df.select(F.col("doc_id").cast("long"), sanitize_text()),
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def place_pieces(pieces_df: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, contiguous from 0.

    Requires ``doc_id``, ``start`` and a ``length`` from 1 to ``window``. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Pieces of equal length are
    interchangeable: they are ranked, across multiple tasks for large groups, and the rank selects a
    slot in the packing plan. Duplicate pieces get consecutive ranks, which map to slots far apart.
    Empty input returns no rows.
    """
    materialized_df = materialize(
        pieces_df.select(
            "length",
            F.xxhash64("doc_id", "start").alias("order"),
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").dropFields("sequence_id", "offset").alias("piece"),
        )
    )
    # Bucket invalid lengths under 0, so at most one row per length is collected to the driver.
    length_bucket = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in materialized_df.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )

    slots_df = pieces_df.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(histogram))
    )
    return (
        running_total(materialized_df, ["length"], ["order", "row"], F.lit(1))
        .join(F.broadcast(slots_df), "length")
        .withColumn(
            "before", F.expr("bigint(CAST(before AS decimal(18, 0)) * stride % total)")
        )
        .filter("first_rank <= before AND before < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (before - first_rank) DIV per_sequence AS sequence_id",
            "at + (before - first_rank) % per_sequence * length AS offset",
        )
    )


def add_copy_index(placed_df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based index among the pieces with the same ``doc_id`` and ``start``.

    Duplicates are ordered by ``sequence_id`` and ``offset``, and (``doc_id``, ``start``, ``copy``)
    is a unique key. Null ids form a single group. An existing ``copy`` column is replaced. Empty
    input returns no rows.
    """
    keyed_df = placed_df.select(
        F.concat_ws(":", "start", "doc_id").alias("original"),
        "sequence_id",
        "offset",
        F.struct("*").dropFields("copy").alias("piece"),
    )
    ranked_df = running_total(
        keyed_df, ["original"], ["sequence_id", "offset"], F.lit(1)
    )
    return ranked_df.selectExpr("piece.*", "before AS copy")


def assemble_sequences(
    placed_df: DataFrame, pad_id: int = 0, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Build one row per sequence with ``ids``, ``n_tokens`` before padding, and piece ``offsets``.

    Each sequence is padded to ``window``, unless its length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    padded_length = F.when(F.bit_count(n_tokens) == 1, n_tokens).otherwise(window)
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(4, "little"))
    return (
        placed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, (4 * padded_length).cast("int"), padding).alias(
                "ids"
            ),
        )
    )


def _coprime_stride(count: int) -> int:
    """Return a stride near the golden section of ``count``, coprime to it so it hits every slot."""
    return next(
        stride
        for stride in itertools.count(count * 382 // 1000)
        if math.gcd(stride, count) <= 1
    )


def _build_slot_table(plan: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the rank range and target position for each (pattern, length).

    Nearly every pattern exhausts a length or a combination, so there are only a few per length.
    """
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    assigned_counts[length] + per_sequence * repeats,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * repeats
            offset += per_sequence * length
        first_sequence += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    strides = np.array(
        [_coprime_stride(assigned_counts[length]) for length, *_ in rows], np.int64
    )
    return pa.table(dict(zip(_SLOT_COLUMNS, columns), stride=strides))

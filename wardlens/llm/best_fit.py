"""Bin-pack document pieces into as few sequences as it can, without splitting them further.

Only the length histogram is collected to the driver. :mod:`wardlens.llm.configurations` turns it
into a packing plan, which defines an ordered list of slots for each length. Pieces are numbered
within each length, across as many tasks as needed, and each is assigned the slot with its number.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.arrays import lengths_to_offsets
from wardlens.llm.configurations import Configuration, plan_configurations
from wardlens.llm.packing import CONTEXT_WINDOW, split_into_pieces
from wardlens.operators.running import running_total
from wardlens.sources.scratch import materialize


def pack_best_fit(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Tokenise the documents and pack them with :func:`place_pieces_best_fit`.

    Only documents longer than the window are split. Each piece has ``doc_id``, its index ``piece``,
    ``start``, ``length``, ``doc_tokens`` and ``ids``. Null or empty text yields only ``end_id``.
    A very long document needs a few dozen times its size in task memory. Every row is treated as a
    document, even if its id is null or duplicated. Other columns are dropped.
    """
    return place_pieces_best_fit(
        split_into_numbered_pieces(docs, tokenizer, end_id, window), window
    )


def split_into_numbered_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = CONTEXT_WINDOW
) -> DataFrame:
    """Return the pieces for :func:`pack_best_fit`, before they are assigned to sequences."""
    pieces = split_into_pieces(docs, tokenizer, end_id, window)
    return pieces.withColumn("piece", F.expr(f"int(start DIV {window})"))


def place_pieces_best_fit(pieces: DataFrame, window: int = CONTEXT_WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` in that sequence.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``window``. Existing
    ``sequence_id`` and ``offset`` columns are replaced; all others are preserved. Pieces of equal
    length, including duplicate rows, fill that length's slots in pseudo-random order. Empty input
    returns no rows.
    """
    materialized_df = materialize(
        pieces.select(
            F.when(F.col("length").between(1, window), F.col("length"))
            .otherwise(0)
            .alias("size"),
            F.xxhash64(F.monotonically_increasing_id()).alias("lot"),
            F.struct("*").dropFields("sequence_id", "offset").alias("given"),
        )
    )
    histogram = np.zeros(window + 1, np.int64)
    for size, count in materialized_df.groupBy("size").count().collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )

    # Bin the slot ranges into pages so the range join compares each piece with only a few ranges.
    slot_ranges = pieces.sparkSession.createDataFrame(
        _stretches(plan_configurations(histogram))
    )
    paged_ranges = slot_ranges.selectExpr(
        "*", "explode(sequence(first DIV page_size, last DIV page_size)) AS page"
    )
    page_sizes = slot_ranges.filter("first = 0").select("size", "page_size")
    return (
        running_total(materialized_df, ["size"], ["lot"], F.lit(1))
        .join(F.broadcast(page_sizes), "size")
        .withColumn("page", F.expr("before DIV page_size"))
        .join(F.broadcast(paged_ranges), ["size", "page"])
        .filter("before BETWEEN first AND last")
        .selectExpr(
            "given.*",
            "first_sequence + (before - first) DIV per_sequence AS sequence_id",
            "at + (before - first) % per_sequence * size AS offset",
        )
    )


def _stretches(plan: Mapping[Configuration, int]) -> pa.Table:
    """Return the slot range (``first`` to ``last``) and placement per configuration and length.

    The plan size is bounded by the solver's step count, so this table does not grow with the
    number of pieces.
    """
    rows, sequence_id = [], 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for size, count in configuration:
            rows.append((size, count * num_sequences, sequence_id, count, offset))
            offset += size * count
        sequence_id += num_sequences
    size, slot_counts, first_sequence, count, offset = (
        np.array(sorted(rows), np.int64).reshape(-1, 5).T
    )
    slot_offsets = lengths_to_offsets(slot_counts)
    group_start = np.searchsorted(size, size)
    group_end = np.searchsorted(size, size, "right")
    return pa.table(
        {
            "size": size,
            "first": slot_offsets[:-1] - slot_offsets[group_start],
            "last": slot_offsets[1:] - slot_offsets[group_start] - 1,
            "page_size": (slot_offsets[group_end] - slot_offsets[group_start])
            // (group_end - group_start),
            "first_sequence": first_sequence,
            "per_sequence": count,
            "at": offset,
        }
    )

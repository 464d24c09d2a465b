"""Reads and writes a tokenized corpus as compressed, checksummed blocks.

A corpus is a directory of Parquet shards with one row per block: ``shard``, ``first_token`` (offset
within the shard), ``n_tokens`` and ``block``. Parquet is only a container, which provides Spark's
commit protocol on any file system. Each block is self-contained, with this little-endian layout:

    magic "WTK1" | CRC-32 of the rest | CRC-32 of the ids | document count | index size | index | ids

The index is zlib-compressed and holds each document's id, token count and a null flag for the id.
The token ids are encoded by :mod:`wardlens.llm.range_coder`.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.llm.arrays import to_binary_array, lengths_to_offsets
from wardlens.llm.range_coder import decode_ids, encode_ids
from wardlens.llm.tokenization import (
    ENCODED_BYTES,
    Encoder,
    encoder_for,
    broadcast_tokenizer,
)
from wardlens.llm.workers import Batches, map_batches, slice_text_batches, sanitize_text

IDS_PER_BLOCK = 2 << 20

_MAGIC = b"WTK1"
_BLOCK_PREFIX = struct.Struct("<4sI")
_HEADER = struct.Struct("<III")
_SHARD_SCHEMA = "shard int, first_token long, n_tokens long, block binary"

# Blocks are already compressed, and large enough that row groups must be flushed every few rows.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

TokenizedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Write each document's token ids and ``end_id`` to a new directory, sorted by ``doc_id``.

    A block is flushed soon after it reaches ``block_ids`` tokens, and documents are never split
    across blocks. A null or empty text is written as ``end_id`` only. Null ids sort last, and rows
    with the same id are all written, ordered by text hash. Other columns are not stored. Empty
    input produces files that read back as no rows. A very long text needs dozens of times its size
    in task memory.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        token_offset = 0
        for documents in _tokenize_into_blocks(
            batches, encoder_for(tokenizer_broadcast.value), end_id, block_ids
        ):
            num_tokens = len(documents[2])
            yield pa.record_batch(
                {
                    "first_token": [token_offset],
                    "n_tokens": [num_tokens],
                    "block": [pack_block(*documents)],
                }
            )
            token_offset += num_tokens

    sort_keys = [F.asc_nulls_last("doc_id"), "digest"]
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
        .withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    blocks_df = map_batches(
        sorted_df, encode_partition, "first_token long, n_tokens long, block binary"
    )
    shards_df = blocks_df.select(F.spark_partition_id().alias("shard"), "*")
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the token offset within the whole corpus, and ``ids`` holds little-endian unsigned
    32-bit integers. A corrupt block fails the read.
    """

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for shard, first_token, block in zip(
                batch["shard"], batch["first_token"], batch["block"]
            ):
                doc_ids, lengths, token_ids = unpack_block(block.as_py())
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "shard": pa.repeat(shard, len(lengths)),
                        "doc_id": doc_ids,
                        "start": first_token.as_py() + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": to_binary_array(token_ids, offsets),
                    }
                )

    blocks_df = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    # The totals have one row per writer task, so the unpartitioned window and broadcast are safe.
    shard_offset = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_totals_df = blocks_df.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    return (
        map_batches(
            blocks_df,
            decode_partition,
            "shard int, doc_id long, start long, n_tokens long, ids binary",
        )
        .join(
            F.broadcast(shard_totals_df.select("shard", shard_offset.alias("earlier"))),
            "shard",
        )
        .selectExpr("doc_id", "earlier + start AS start", "n_tokens", "ids")
    )


def pack_block(doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
    """Serialize document ids, token counts and concatenated token ids into a block."""
    columns = [doc_ids.fill_null(0), lengths, doc_ids.is_null()]
    index = zlib.compress(
        np.array([np.asarray(column) for column in columns], "<i8").tobytes()
    )
    header = _HEADER.pack(
        zlib.crc32(token_ids.astype("<u4", copy=False)), len(lengths), len(index)
    )
    body = header + index + encode_ids(token_ids)
    return _BLOCK_PREFIX.pack(_MAGIC, zlib.crc32(body)) + body


def unpack_block(block: bytes) -> TokenizedDocuments:
    """Deserialize a :func:`pack_block` block, verifying checksums before and after decoding."""
    body = block[_BLOCK_PREFIX.size :]
    if block[: _BLOCK_PREFIX.size] != _BLOCK_PREFIX.pack(_MAGIC, zlib.crc32(body)):
        raise CorruptBlockError("a token block does not match its checksum")
    checksum, num_docs, index_size = _HEADER.unpack_from(body)
    index = zlib.decompress(body[_HEADER.size : _HEADER.size + index_size])
    doc_ids, lengths, null_flags = np.frombuffer(index, "<i8").reshape(3, num_docs)
    token_ids = decode_ids(body[_HEADER.size + index_size :]).astype("<u4", copy=False)
    if zlib.crc32(token_ids) != checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return pa.array(doc_ids, mask=null_flags != 0), lengths, token_ids


def _tokenize_into_blocks(
    batches: Batches, encoder: Encoder, end_id: int, block_ids: int
) -> Iterator[TokenizedDocuments]:
    """Tokenize the rows and yield them in groups of about ``block_ids`` tokens."""
    buffer: list[TokenizedDocuments] = []

    def flush() -> TokenizedDocuments:
        doc_ids, lengths, token_ids = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(token_ids),
        )

    for batch in slice_text_batches(batches, min(ENCODED_BYTES, 2 * block_ids)):
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        buffer.append((batch["doc_id"], np.diff(offsets), token_ids))
        if sum(len(chunk[2]) for chunk in buffer) >= block_ids:
            yield flush()
    if buffer:
        yield flush()

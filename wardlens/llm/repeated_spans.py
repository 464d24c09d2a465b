"""Exact substring deduplication across documents, using sharded suffix arrays.

Implements Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A single
suffix array cannot span a cluster, so :mod:`wardlens.llm.anchors` assigns all copies of a string
the same partition key, ``home``. Each task concatenates the fragments for several keys into a
shard, builds its suffix array, and finds duplicates from the longest common prefix (LCP) of
adjacent suffixes.

The ``turn`` column is the document id used for precedence: the lowest value keeps its copy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.llm import anchors
from wardlens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from wardlens.llm.relay import FAN_OUT, ENVELOPE_SCHEMA, ShuffleRelay
from wardlens.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from wardlens.llm.workers import Batches, GroupBatcher, map_batches, slices
from wardlens.operators.relational import get_shuffle_partitions
from wardlens.sources.shipping import ship_library

BUCKET_BYTES = 4 << 20
BUCKET_ROWS = 20_000
BUCKETS_PER_SLOT = 3
SHARD_BYTES = 1 << 19

_INT64_MAX = np.iinfo(np.int64).max
_SPAN_COLUMNS = ["bucket", "doc", "start", "length"]
_SPAN_SCHEMA = ", ".join(f"{column} long" for column in _SPAN_COLUMNS)
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, home long, turn long, text binary"
_CUT_RESULT_SCHEMA = (
    "kept binary, n_bytes long, spans array<struct<start: long, length: long>>"
)


def remove_repeated_spans(
    docs: DataFrame,
    window_size: int = 50,
    whole_characters: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
    hot_threshold: int = anchors.HOT_ANCHOR_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every ``window_size``-byte substring that also occurs under a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. The
    ``text`` column is replaced by ``kept`` (the remaining bytes), ``n_bytes`` (the original size)
    and ``spans`` (the maximal removed ranges). With ``whole_characters``, spans are extended to
    UTF-8 character boundaries.

    A null text is treated as empty and stays null. Rows with the same id are not deduplicated
    against each other, and null ids sort last. Other columns pass through unless their names clash
    with the output columns. Empty input returns no rows. A very long text needs about 50 times its
    size in task memory, and suffix sorting a text with a short repeating period takes about 3 s/MB.

    An anchor with more than ``hot_threshold`` distinct fragments is routed per window to limit
    skew. ``fan_out`` caps the shuffle rows used for a bucket's requests or a slot's responses.
    """
    ship_library(docs.sparkSession)
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_partitions = get_shuffle_partitions(docs)
    num_buckets = max(
        (total_bytes or 0) // bucket_bytes + num_rows // BUCKET_ROWS + 1,
        min(2 * num_partitions, num_rows // 100),
    )
    num_slots = num_buckets // BUCKETS_PER_SLOT + 1
    request_relay = ShuffleRelay(
        anchors.ANCHOR_REQUEST_SCHEMA, "bucket", "slot", num_slots, fan_out
    )
    response_relay = ShuffleRelay(
        anchors.ANCHOR_RESPONSE_SCHEMA, "slot", "bucket", num_buckets, fan_out
    )

    # All three passes over the buckets reuse the output of this shuffle.
    bucketed_df = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_buckets)).alias("bucket"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_INT64_MAX)).alias("turn"),
        F.col("text").cast("binary"),
        F.struct("*").dropFields("text", "kept", "n_bytes", "spans").alias("others"),
    ).repartition(num_partitions, "bucket")

    def repartition_and_group(df: DataFrame, key: str):
        return df.repartition(num_partitions, key).groupBy(key)

    def group_by_bucket():
        return bucketed_df.toDF(*bucketed_df.columns).groupBy("bucket")

    def build_requests(bucket: pa.Table) -> pa.Table:
        runs = anchors.find_anchor_runs(
            *get_bytes_and_offsets(_sort_bucket(bucket)["text"]), window_size, num_slots
        )
        return request_relay.pack(
            anchors.build_anchor_requests(bucket["bucket"][0].as_py(), runs)
        )

    def build_responses(requests: pa.Table) -> pa.Table:
        return response_relay.pack(
            anchors.build_anchor_responses(
                request_relay.unpack(requests), hot_threshold
            )
        )

    def extract_fragments(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        return extract_candidate_fragments(
            _sort_bucket(bucket),
            response_relay.unpack(responses),
            window_size,
            num_slots,
        )

    def find_spans(batches: Batches) -> Batches:
        return _find_spans_in_partition(batches, window_size)

    def remove_bucket_spans(bucket: pa.Table, spans: pa.Table) -> pa.Table:
        return _remove_spans(_sort_bucket(bucket), spans, whole_characters)

    grouped_requests = request_relay.deliver(
        group_by_bucket().applyInArrow(build_requests, ENVELOPE_SCHEMA)
    )
    grouped_responses = response_relay.deliver(
        grouped_requests.applyInArrow(build_responses, ENVELOPE_SCHEMA)
    )
    fragments_df = (
        group_by_bucket()
        .cogroup(grouped_responses)
        .applyInArrow(extract_fragments, _FRAGMENT_SCHEMA)
    )
    partitioned_df = fragments_df.repartition(
        num_partitions, "home"
    ).sortWithinPartitions("home", "text")
    spans_df = map_batches(partitioned_df, find_spans, _SPAN_SCHEMA)
    schema = StructType(
        [bucketed_df.schema["others"], *StructType.fromDDL(_CUT_RESULT_SCHEMA)]
    )
    result_df = (
        group_by_bucket()
        .cogroup(repartition_and_group(spans_df, "bucket"))
        .applyInArrow(remove_bucket_spans, schema)
    )
    return result_df.select("others.*", "kept", "n_bytes", "spans")


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, offset and length of each run of duplicate windows.

    A window is a duplicate if it also occurs under a smaller document id. Suffixes that share their
    first ``window_size`` bytes are adjacent in the suffix array. Windows that cross a fragment
    boundary are sorted with the rest, but never count as a match and are never removed.
    """
    suffixes = build_suffix_array(data)
    group_starts = np.flatnonzero(
        compute_permuted_lcp(data, suffixes)[suffixes] < window_size
    )
    sizes = np.diff(offsets)
    in_bounds = np.arange(window_size, len(data) + window_size) <= offsets[1:].repeat(
        sizes
    )
    suffix_doc_ids = np.where(in_bounds, doc_ids.repeat(sizes), _INT64_MAX)[suffixes]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )

    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes[suffix_doc_ids > min_doc_ids]] = True
    positions = np.flatnonzero(is_duplicate & in_bounds)
    fragment_idx = np.searchsorted(offsets, positions, "right") - 1
    run_starts = find_run_starts(fragment_idx, positions - np.arange(len(positions)))
    lengths = np.diff(run_starts, append=len(positions)) + window_size - 1
    return (
        fragment_idx[run_starts],
        positions[run_starts] - offsets[fragment_idx[run_starts]],
        lengths,
    )


def _sort_bucket(bucket: pa.Table) -> pa.Table:
    """Sort a bucket deterministically so that document indices match across passes."""
    return bucket.sort_by([("turn", "ascending"), ("text", "ascending")])


def extract_candidate_fragments(
    bucket: pa.Table, responses: pa.Table, window_size: int, num_slots: int
) -> pa.Table:
    """Return a bucket's candidate duplicate fragments, each with its ``home`` partition key."""
    data, offsets = get_bytes_and_offsets(bucket["text"])
    runs = anchors.AnchorRuns(*np.zeros((4, 0), np.int64))
    if responses.num_rows:
        runs = anchors.route_candidate_runs(
            data,
            anchors.find_anchor_runs(data, offsets, window_size, num_slots),
            responses,
            window_size,
        )

    def iter_fragment_batches(
        runs: anchors.AnchorRuns,
    ) -> Iterator[tuple[anchors.AnchorRuns, pa.RecordBatch]]:
        for batch_slice in slices(runs.windows + window_size - 1, 1 << 21):
            doc_idx, start, num_windows, partition_key = batch_runs = (
                anchors.AnchorRuns(*(column[batch_slice] for column in runs))
            )
            length = num_windows + window_size - 1
            columns = {
                "bucket": pa.repeat(bucket["bucket"][0], len(doc_idx)),
                "doc": doc_idx,
                "start": start - offsets[doc_idx],
                "length": length,
                "home": partition_key,
                "turn": bucket["turn"].to_numpy()[doc_idx],
                "text": to_binary_array(
                    data[concat_ranges(start, length)], lengths_to_offsets(length)
                ),
            }
            yield batch_runs, _nullify_duplicate_texts(pa.record_batch(columns))

    batches = []
    for batch_runs, batch in iter_fragment_batches(runs):
        is_hot = (batch_runs.anchor == anchors.ROUTE_PER_WINDOW) & np.asarray(
            batch["text"].is_valid()
        )
        batches.append(batch.filter(~is_hot))
        if is_hot.any():
            hot_runs = anchors.AnchorRuns(*(column[is_hot] for column in batch_runs))
            batches += [
                batch
                for _, batch in iter_fragment_batches(
                    anchors.split_runs_into_windows(data, hot_runs, window_size)
                )
            ]
    return pa.Table.from_batches(map(_merge_overlapping_duplicates, batches))


def _merge_overlapping_duplicates(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping duplicate fragments into one row each. Assumes position order."""
    duplicates = fragments.filter(fragments["text"].is_null())
    doc_idx, start, length = (
        np.asarray(duplicates[column]) for column in ("doc", "start", "length")
    )
    end = start + length
    run_starts = find_run_starts(doc_idx, np.cumsum(start > np.roll(end, 1)))
    lengths = pa.array(np.maximum.reduceat(end, run_starts) - start[run_starts])
    merged = duplicates.take(run_starts).set_column(
        _SPAN_COLUMNS.index("length"), "length", lengths
    )
    return pa.concat_batches([merged, fragments.filter(fragments["text"].is_valid())])


def _deduplicate_texts(
    fragments: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct texts, the minimum document id of each, and each fragment's text index."""
    encoded = fragments["text"].dictionary_encode(null_encoding="encode")
    codes = np.asarray(encoded.indices)
    min_doc_ids = np.full(len(encoded.dictionary), _INT64_MAX)
    np.minimum.at(min_doc_ids, codes, np.asarray(fragments["turn"]))
    return encoded.dictionary, min_doc_ids, codes


def _nullify_duplicate_texts(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Pre-aggregate by nulling the text of exact duplicates of an earlier document's fragment.

    A duplicate is removed in full and matches nothing that the original does not, so it need not be
    shuffled to its ``home`` partition. This avoids skew when a passage has millions of copies.
    """
    texts, min_doc_ids, codes = _deduplicate_texts(fragments)
    is_duplicate = np.asarray(fragments["turn"]) > min_doc_ids[codes]
    return pa.record_batch(
        {
            **dict(zip(fragments.column_names, fragments.columns)),
            "home": np.where(is_duplicate, fragments["bucket"], fragments["home"]),
            "text": texts.take(pa.array(codes, mask=is_duplicate)),
        }
    )


def _find_spans_in_partition(batches: Batches, window_size: int) -> Batches:
    """Yield the spans to remove from a partition of fragments sorted by ``home``."""
    batcher = GroupBatcher("home", SHARD_BYTES)
    for batch in map(_nullify_duplicate_texts, batches):
        yield batch.select(_SPAN_COLUMNS).filter(batch["text"].is_null())
        for shard in batcher.add(batch.filter(batch["text"].is_valid())):
            yield _find_spans_in_shard(shard, window_size)
    for shard in batcher.finish():
        yield _find_spans_in_shard(shard, window_size)


def _find_spans_in_shard(shard: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the spans to remove from a shard made up of complete ``home`` groups."""
    shard = _nullify_duplicate_texts(shard)
    duplicates = shard.select(_SPAN_COLUMNS).filter(shard["text"].is_null())
    shard = shard.filter(shard["text"].is_valid())
    texts, min_doc_ids, codes = _deduplicate_texts(shard)
    text_idx, offset, length = find_repeated_windows(
        *get_bytes_and_offsets(texts), min_doc_ids, window_size
    )

    run_counts = np.bincount(text_idx, minlength=len(texts))
    run_idx = concat_ranges(lengths_to_offsets(run_counts)[codes], run_counts[codes])
    bucket, doc_idx, start = (
        np.asarray(shard[column]).repeat(run_counts[codes])
        for column in _SPAN_COLUMNS[:3]
    )
    matched_spans = pa.record_batch(
        [bucket, doc_idx, start + offset[run_idx], length[run_idx]], _SPAN_COLUMNS
    )
    return pa.concat_batches([duplicates, matched_spans])


def _remove_spans(
    bucket: pa.Table, spans: pa.Table, whole_characters: bool
) -> pa.Table:
    """Merge overlapping or adjacent spans and remove them from the bucket's documents."""
    data, offsets = get_bytes_and_offsets(bucket["text"])
    spans = spans.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc_idx, start, length = (
        spans[column].to_numpy() for column in ("doc", "start", "length")
    )
    start = start + offsets[doc_idx]
    end = start + length
    if whole_characters:
        is_continuation = np.append(data & 0xC0 == 0x80, False)
        is_continuation[offsets] = False
        for _ in range(3):
            start = start - is_continuation[start]
            end = end + is_continuation[end]
    has_gap = start > np.append(-1, np.maximum.accumulate(end))[:-1]
    run_starts = find_run_starts(doc_idx, np.cumsum(has_gap))
    doc_idx = doc_idx[run_starts]
    start = start[run_starts]
    end = np.maximum.reduceat(end, run_starts)

    segment_lengths = np.diff(
        np.column_stack([start, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = (np.arange(len(segment_lengths)) % 2 == 0).repeat(segment_lengths)
    span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
    deduped_texts = to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(end - start)[span_offsets]
    )
    nullable_indices = pa.array(
        np.arange(len(deduped_texts)), mask=bucket["text"].is_null().to_numpy()
    )
    span_structs = pa.StructArray.from_arrays(
        [start - offsets[doc_idx], end - start], ["start", "length"]
    )
    return pa.table(
        {
            "others": bucket["others"],
            "kept": deduped_texts.take(nullable_indices),
            "n_bytes": np.diff(offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), span_structs
            ),
        }
    )

"""Find candidate duplicate substrings using minimisers, without shuffling the text itself.

The anchor of a byte window is its minimiser: the minimum hash of the shorter n-grams inside it.
Identical windows have the same anchor, and adjacent windows usually do too. A window can therefore
be a duplicate only if its anchor occurs at least twice, and giving each anchor a single routing key
(the ``homes`` column) co-locates all copies of the window.

Each bucket of documents sends its distinct anchors, in packed rows, to their hash partitions
(slots). Each slot responds with the routing keys of the repeated anchors. The bucket then extracts
the text fragments to shuffle by routing key.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
)

_ROUTING_FIELDS = {"slot": pa.int64(), "bucket": pa.int64(), "checks": pa.binary()}
ANCHOR_REQUEST_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "origins": pa.binary(), "counts": pa.binary()}
)
ANCHOR_RESPONSE_SCHEMA = pa.schema({**_ROUTING_FIELDS, "homes": pa.binary()})

# A rare anchor is routed by one text region that contains it, so a duplicated passage is not split.
RARE_ANCHOR_THRESHOLD = 64
REGION_BITS = 12
# A more frequent anchor is routed by its own hash. Above this count it is marked ROUTE_PER_WINDOW:
# each bucket deduplicates its fragments, then routes their windows individually.
HOT_ANCHOR_THRESHOLD = 50_000
ROUTE_PER_WINDOW = 0

_HASH_CHUNK_SIZE = 1 << 15


class AnchorRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor: document, start byte, window count and anchor."""

    doc: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, width: int, num_slots: int
) -> AnchorRuns:
    """Group all ``width``-byte windows that lie within a single document into runs by anchor.

    An anchor is encoded with its slot in the high 32 bits and a fingerprint in the low 32 bits.
    Hash collisions only add candidates to examine; they do not affect correctness.
    """
    starts = [np.zeros(0, np.int64)]
    minima = [np.zeros(0, np.uint64)]
    # Also split runs at the start of each document and at the first window that crosses its end.
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = breaks[np.maximum(offsets[1:] - width + 1, offsets[:-1])] = True
    for chunk_start in range(0, len(data) - width + 1, _HASH_CHUNK_SIZE):
        min_hashes = _window_min_hashes(
            data[max(chunk_start - 1, 0) : chunk_start + _HASH_CHUNK_SIZE + width - 1],
            width,
        )
        if not chunk_start:
            min_hashes = np.append(min_hashes[:1], min_hashes)
        changes = np.flatnonzero(
            (min_hashes[1:] != min_hashes[:-1])
            | breaks[chunk_start : chunk_start + len(min_hashes) - 1]
        )
        starts.append(chunk_start + changes)
        minima.append(min_hashes[changes + 1])

    start = np.concatenate(starts)
    hashes = mix64(np.concatenate(minima))
    window_counts = np.diff(start, append=len(data) - width + 1)
    doc = np.arange(len(offsets) - 1).repeat(np.diff(np.searchsorted(start, offsets)))
    slot = ((hashes >> np.uint64(32)) * np.uint64(num_slots) >> np.uint64(32)).view(
        np.int64
    )
    within_doc = start + width <= offsets[doc + 1]
    return AnchorRuns(
        *(
            x[within_doc]
            for x in (doc, start, window_counts, slot << 32 | hashes.astype(np.uint32))
        )
    )


def _window_min_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum n-gram hash of each window, where n is half the width, rounded up.

    Both the n-gram hashes and the sliding minimum are computed by repeated doubling.
    """
    ngram_size = (width + 1) // 2
    min_hashes = _hash_ngrams(data, ngram_size)
    span = 1
    while span < width - ngram_size + 1:
        step = min(span, width - ngram_size + 1 - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the ``ngram_size`` bytes starting at each position."""
    if ngram_size >= 8:
        hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
        span = 8
    else:
        hashes, span = data.astype(np.uint64), 1
    hashes = mix64(hashes)
    while span < ngram_size:
        step = min(span, ngram_size - span)
        multiplier = np.uint64(0x9E3779B97F4A7C15 + 2 * span)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        span = span + step
    return hashes


def build_anchor_requests(bucket: int, runs: AnchorRuns) -> pa.Table:
    """Build one row per slot with the bucket's distinct anchors and their regions and counts."""
    order = np.argsort(runs.anchor)
    group_starts = find_run_starts(runs.anchor[order])
    anchors = runs.anchor[order[group_starts]]
    counts = np.diff(group_starts, append=len(order))
    regions = np.minimum.reduceat(runs.start[order], group_starts) >> REGION_BITS
    offsets = np.append(find_run_starts(anchors >> 32), len(anchors))
    return pa.table(
        {
            "slot": anchors[offsets[:-1]] >> 32,
            "bucket": np.full(len(offsets) - 1, bucket),
            "checks": to_binary_array(anchors.astype(np.uint32), offsets),
            "origins": to_binary_array(regions.astype(np.uint16), offsets),
            "counts": to_binary_array(
                counts.clip(max=0xFFFF).astype(np.uint16), offsets
            ),
        }
    )


def build_anchor_responses(
    requests: pa.Table, hot_threshold: int = HOT_ANCHOR_THRESHOLD
) -> pa.Table:
    """For one slot, return each bucket's routing keys for anchors that occur more than once."""
    fingerprints, offsets = _unpack_binary_column(requests["checks"], np.uint32)
    buckets = requests["bucket"].to_numpy()
    sort_keys = np.sort(
        fingerprints.astype(np.int64) << 31 | np.arange(len(fingerprints))
    )
    order, group_starts = sort_keys & 0x7FFFFFFF, find_run_starts(sort_keys >> 31)
    group_sizes = np.diff(group_starts, append=len(sort_keys))
    counts = _unpack_binary_column(requests["counts"], np.uint16)[0][order]
    totals = np.add.reduceat(counts, group_starts, dtype=np.int64)

    group_starts, group_sizes, totals = (
        x[totals > 1] for x in (group_starts, group_sizes, totals)
    )
    entries = order[concat_ranges(group_starts, group_sizes)]
    request_idx = np.searchsorted(offsets, entries, "right") - 1
    origins = (
        buckets[request_idx] << 16
        | _unpack_binary_column(requests["origins"], np.uint16)[0][entries]
    )
    anchor_keys = ~(requests["slot"][0].as_py() << 32 | sort_keys[group_starts] >> 31)
    region_keys = np.minimum.reduceat(origins, lengths_to_offsets(group_sizes)[:-1])
    routing_keys = mix64(
        np.where(totals <= RARE_ANCHOR_THRESHOLD, region_keys, anchor_keys).view(
            np.uint64
        )
    )
    routing_keys = np.where(
        totals > hot_threshold, ROUTE_PER_WINDOW, routing_keys.astype(np.uint32) | 1
    ).repeat(group_sizes)

    request_order = np.argsort(entries)
    offsets = np.append(find_run_starts(request_idx[request_order]), len(entries))
    return pa.table(
        {
            "bucket": buckets[request_idx[request_order][offsets[:-1]]],
            "slot": pa.repeat(requests["slot"][0], len(offsets) - 1),
            "checks": to_binary_array(fingerprints[entries[request_order]], offsets),
            "homes": to_binary_array(routing_keys[request_order], offsets),
        }
    )


def route_candidate_runs(
    data: np.ndarray, runs: AnchorRuns, responses: pa.Table, width: int
) -> AnchorRuns:
    """Return the runs of candidate duplicate windows, with the routing key in ``anchor``."""
    fingerprints, offsets = _unpack_binary_column(responses["checks"], np.uint32)
    anchors = responses["slot"].to_numpy().repeat(np.diff(offsets)) << 32 | fingerprints
    order = np.argsort(anchors)
    match_idx = order[
        np.searchsorted(anchors[order], runs.anchor).clip(max=len(order) - 1)
    ]
    is_repeated = anchors[match_idx] == runs.anchor
    routing_keys = _unpack_binary_column(responses["homes"], np.uint32)[0][
        match_idx[is_repeated]
    ].astype(np.int64)
    doc, start, window_counts, _ = (column[is_repeated] for column in runs)

    # Merge contiguous runs that share a routing key. Runs of hot anchors stay separate, so that
    # copies of a passage split at the same boundaries and can be deduplicated.
    hot_run_ids = np.cumsum(routing_keys == ROUTE_PER_WINDOW)
    group_starts = find_run_starts(
        doc, routing_keys, hot_run_ids, start - lengths_to_offsets(window_counts)[:-1]
    )
    return AnchorRuns(
        doc[group_starts],
        start[group_starts],
        np.add.reduceat(window_counts, group_starts),
        routing_keys[group_starts],
    )


def split_runs_into_windows(
    data: np.ndarray, runs: AnchorRuns, width: int
) -> AnchorRuns:
    """Split runs into single-window runs, each routed by a hash of the whole window."""
    lengths = runs.windows + width - 1
    hashes = _hash_ngrams(data[concat_ranges(runs.start, lengths)], width).view(
        np.int64
    )
    routing_keys = hashes[concat_ranges(lengths_to_offsets(lengths)[:-1], runs.windows)]
    start = concat_ranges(runs.start, runs.windows)
    return AnchorRuns(
        runs.doc.repeat(runs.windows), start, np.ones_like(start), routing_keys
    )


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize

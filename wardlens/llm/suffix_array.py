"""Suffix array construction by induced sorting, and longest common prefix (LCP) arrays.

Construction uses SA-IS (Nong, Zhang and Chan, 2009); LCP follows Kärkkäinen, Manzini and
Puglisi, "Permuted Longest-Common-Prefix Array" (2009). Both run on a single shard within a task.
"""

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

MAX_CHUNK_SIZE = 1 << 16
MIN_CHUNK_SIZE = 96

_PENDING = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a byte array, in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int16) + 1, np.int16(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a text that ends with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    partially_sorted = _induced_sort(text, is_s_type, counts, lms_positions)
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        partially_sorted[is_lms[partially_sorted]]
    ]
    names = np.empty(len(lms_positions), np.int32)
    names[order] = _name_substrings(
        text,
        lms_positions[order],
        np.diff(lms_positions, append=lms_positions[-1])[order] + 1,
    )
    return _induced_sort(text, is_s_type, counts, lms_positions[_sort_suffixes(names)])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols shares one type."""
    starts = find_run_starts(text)
    symbols = text[starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True), np.diff(starts, append=len(text))
    )


def _name_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted substrings."""
    differs = np.append(False, lengths[1:] != lengths[:-1])
    same_length_idx = np.flatnonzero(~differs)[1:]
    if len(same_length_idx):
        positions = concat_ranges(starts[same_length_idx], lengths[same_length_idx])
        prev_positions = positions + np.repeat(
            starts[same_length_idx - 1] - starts[same_length_idx],
            lengths[same_length_idx],
        )
        mismatches = text[positions] != text[prev_positions]
        differs[same_length_idx] = np.logical_or.reduceat(
            mismatches, lengths_to_offsets(lengths[same_length_idx])[:-1]
        )
    return np.cumsum(differs)


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """From the LMS suffixes, induce L-type suffixes left to right, then S-type right to left."""
    bounds = lengths_to_offsets(counts)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    sub_bucket_sizes = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(counts)), sub_bucket_sizes)

    # Suffix 0 has no predecessor to induce, so it doubles as the placeholder for unused slots.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    _append_to_buckets(
        slots[::-1],
        len(text) - bounds[1:],
        lms_positions[::-1],
        text[lms_positions[::-1]],
    )
    _scan(slots, bounds[:-1].copy(), np.roll((text + 1) * ~is_s_type - 1, 1))
    slots[1:][is_s_slot[1:]] = _PENDING
    prev_symbols = np.roll((text + 1) * is_s_type - 1, 1)
    prev_symbols[0] = -1
    _scan(slots[::-1], len(text) - bounds[1:], prev_symbols)
    return slots


def _scan(slots: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray) -> None:
    """Scan the slots in order, appending each suffix's predecessor to its symbol's bucket.

    ``prev_symbols`` holds that symbol, or -1 if this pass does not place the predecessor. All slots
    before the next pending one are final, so they are processed as one vectorized chunk. Short
    chunks, as in long runs of one symbol, fall back to a scalar loop.
    """
    pos, lookahead = 0, MIN_CHUNK_SIZE
    while pos < len(slots):
        window = slots[pos : pos + lookahead]
        pending_idx = int(window.argmin())
        chunk_size = pending_idx if window[pending_idx] == _PENDING else len(window)
        if chunk_size >= MIN_CHUNK_SIZE:
            symbols = prev_symbols.take(window[:chunk_size])
            induce_idx = np.flatnonzero(symbols >= 0)
            _append_to_buckets(
                slots, heads, window[induce_idx] - 1, symbols.take(induce_idx)
            )
        else:
            chunk_size = min(MIN_CHUNK_SIZE, len(window))
            slots_view = slots.data
            heads_view = heads.data
            prev_symbols_view = prev_symbols.data
            for slot in range(pos, pos + chunk_size):
                suffix = slots_view[slot]
                if (symbol := prev_symbols_view[suffix]) >= 0:
                    slots_view[heads_view[symbol]] = suffix - 1
                    heads_view[symbol] += 1
        pos = pos + chunk_size
        lookahead = min(4 * chunk_size, MAX_CHUNK_SIZE)


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, suffixes: np.ndarray, symbols: np.ndarray
) -> None:
    """Write suffixes at the heads of their symbols' buckets, preserving input order."""
    indices = np.arange(len(symbols))
    keys = np.sort(symbols.astype(np.int64) << 32 | indices)
    sorted_symbols = keys >> 32
    bounds = np.concatenate([find_run_starts(sorted_symbols), [len(keys)]])
    buckets = sorted_symbols.take(bounds[:-1])
    sizes = bounds[1:] - bounds[:-1]
    write_offsets = heads.take(buckets)
    slots[(write_offsets - bounds[:-1]).repeat(sizes) + indices] = suffixes.take(
        keys & 0xFFFFFFFF
    )
    heads[buckets] = write_offsets + sizes


def compute_permuted_lcp(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining, irreducible values are compared directly, eight bytes at a time.
    """
    size = len(data)
    prev_suffixes = np.full(size, size, np.int32)
    prev_suffixes[suffixes[1:]] = suffixes[:-1]
    prev_bytes = np.concatenate([[-1], data[:-1], [-2]], dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[prev_suffixes])
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, prev_suffixes[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.flatnonzero(max_lengths)
    depth = 0
    while len(active_pairs):
        diff_bits = (
            uint64_view[left[active_pairs] + depth]
            ^ uint64_view[right[active_pairs] + depth]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[active_pairs] += trailing_zeros >> 3
        depth += 8
        active_pairs = active_pairs[
            (diff_bits == 0) & (max_lengths[active_pairs] > depth)
        ]
    return np.minimum(lengths, max_lengths)

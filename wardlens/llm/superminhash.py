"""Word shingling and set signatures based on Ertl's "SuperMinHash" (2017).

Standard MinHash gives each element an independent value in every signature slot. Here each element
visits the slots in its own permutation, and its value in a slot is the rank of that visit plus a
random fraction. An element that is the minimum in one slot is then unlikely to be the minimum in
another, which lowers the estimator's variance and allows stopping once every slot has been visited.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlens.llm.arrays import find_run_starts, mix64
from wardlens.llm.words import split_words

# Must be prime so that every stride visits all slots.
SIGNATURE_SIZE = 331
# Maximum probability that a pair exactly at the similarity threshold shares no LSH band.
MAX_FALSE_NEGATIVE_RATE = 5e-5

_SETS_PER_BATCH = 128
_UNVISITED = np.iinfo(np.uint32).max
_FRACTION_BITS = 23


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    ASCII letters are lowercased. A text shorter than ``shingle_size`` words has one shingle, and a
    text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64).take(
        words.codes
    )
    # Zero-pad each text so that short texts still produce a full shingle.
    padded = np.insert(hashes, words.offsets[1:].repeat(shingle_size - 1), 0)
    shingles = padded
    for shift in range(1, shingle_size):
        shingles = mix64(shingles[:-1]) + padded[shift:]
    lengths = np.diff(words.offsets)
    starts = words.offsets[:-1] + (shingle_size - 1) * np.arange(len(lengths))
    ends = starts + np.maximum(lengths - shingle_size + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [values[find_run_starts(values)] for values in sorted_shingles]


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one signature of ``SIGNATURE_SIZE`` values per set.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.
    """
    signatures = np.empty((len(shingle_sets), SIGNATURE_SIZE), np.uint32)
    # Batch sets of similar size together, since they finish at about the same rank.
    sizes = np.array([len(values) for values in shingle_sets], np.int64)
    size_order = np.argsort(sizes)
    for start in range(0, len(shingle_sets), _SETS_PER_BATCH):
        batch_idx = size_order[start : start + _SETS_PER_BATCH]
        signatures[batch_idx] = _compute_signature_batch(
            np.concatenate([shingle_sets[i] for i in batch_idx]), sizes[batch_idx]
        )
    return signatures


def _compute_signature_batch(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    minima = np.full((len(sizes), SIGNATURE_SIZE), _UNVISITED, np.uint32)
    seeds = mix64(elements)
    state = (seeds >> np.uint64(32)).astype(np.uint32)
    slot = seeds.astype(np.uint32) % np.uint32(SIGNATURE_SIZE)
    stride = elements.astype(np.uint32) % np.uint32(SIGNATURE_SIZE - 1) + np.uint32(1)
    row_offset = np.repeat(np.arange(len(sizes)) * SIGNATURE_SIZE, sizes)
    active_sets = np.flatnonzero(sizes)
    for rank in range(SIGNATURE_SIZE):
        values = state >> np.uint32(32 - _FRACTION_BITS) | np.uint32(
            rank << _FRACTION_BITS
        )
        np.minimum.at(minima.ravel(), row_offset + slot, values)
        if rank < 4 or rank % 4 == 0:
            has_unvisited = minima[active_sets].max(axis=1, initial=0) == _UNVISITED
            if not has_unvisited.any():
                break
            if not has_unvisited.all():
                active_mask = has_unvisited.repeat(sizes[active_sets])
                state, slot, stride, row_offset = (
                    arr[active_mask] for arr in (state, slot, stride, row_offset)
                )
                active_sets = active_sets[has_unvisited]
        # Multiplier and increment of a standard full-period linear congruential generator (LCG).
        state = state * np.uint32(1_664_525) + np.uint32(1_013_904_223)
        slot += stride
        np.minimum(slot, slot - np.uint32(SIGNATURE_SIZE), out=slot)
    return minima


def choose_rows_per_band(similarity: float) -> int:
    """Return the most rows per band that meet ``MAX_FALSE_NEGATIVE_RATE`` at this similarity."""
    candidates = (
        r
        for r in range(1, 33)
        if (1 - similarity**r) ** (SIGNATURE_SIZE // r) <= MAX_FALSE_NEGATIVE_RATE
    )
    return max(candidates, default=1)


def compute_band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band to a 64-bit key, seeded by band index to keep the bands distinct."""
    num_bands = SIGNATURE_SIZE // rows_per_band
    keys = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys + signatures[:, row * num_bands : (row + 1) * num_bands])
    return keys.view(np.int64)

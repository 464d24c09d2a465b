"""Compresses a block of token ids with an adaptive context-mixing range coder.

The probability of the next id is a mixture of three predictions: the id that last followed the same
two ids (order 2), the id that usually follows the same id (order 1), and the frequencies of all ids
so far (order 0). Mixture weights are learnt separately for each confidence level of the first two.
The model is reset for each block, so blocks can be decoded independently.

A block is split into lanes that advance in lockstep. Each lane has its own arithmetic coder and all
share one model, so a step takes only a few vectorised operations. All arithmetic uses integers, so
the encoding is portable across machines.
"""

import struct
import zlib

import numpy as np

from wardlens.llm.arrays import lengths_to_offsets

IDS_PER_LANE = 512
MAX_TOKEN_ID = (1 << 22) - 1

WEIGHT_BITS = 10
CONTEXT_BITS = 17
FREQUENCY_STEPS = 64
WEIGHT_STEPS = 4

# Header fields: id count, lane count, and size of the compressed metadata in bytes.
_HEADER = struct.Struct("<QII")
_WORD_BITS = np.uint64(32)
_FULL_RANGE = np.iinfo(np.uint64).max


class _AdaptiveModel:
    """Adaptive probability model, updated identically by the encoder and the decoder.

    Order-1 and order-2 table entries are packed as ``symbol * 4 + confidence``, with a confidence
    from 0 to 3. A correct prediction increments the confidence, and a miss decrements it or, if it
    is already 0, replaces the symbol.
    """

    def __init__(self, num_symbols: int, num_lanes: int):
        self.frequency_bits = min(
            max(num_symbols.bit_length() + 4, 16), 32 - WEIGHT_BITS
        )
        self._counts = np.ones(num_symbols, np.int64)
        self._uncounted = []
        self._order1 = np.zeros(num_symbols, np.int32)
        self._order2 = np.zeros(1 << CONTEXT_BITS, np.int32)
        self._context1 = np.zeros(num_lanes, np.intp)
        self._context2 = np.zeros(num_lanes, np.intp)
        self._wins = np.ones((32, 3), np.int64)
        self._steps = 0
        self._rescale_frequencies()
        self._rescale_weights()

    def predict(self) -> None:
        """Set each lane's two predictions and ``mixer``, the index of its first mixture weight."""
        self._entry1 = self._order1.take(self._context1)
        self._entry2 = self._order2.take(self._context2)
        self.guess1, self.guess2 = self._entry1 >> 2, self._entry2 >> 2
        self._trust1, self._trust2 = self._entry1 & 3, self._entry2 & 3
        state = self._trust2 * 8 + self._trust1 * 2 + (self.guess1 == self.guess2)
        self.mixer = (state * 3).astype(np.intp)

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each symbol's coding interval, and update the model."""
        missed1 = symbols != self.guess1
        missed2 = symbols != self.guess2
        escaped = missed1 & missed2
        component = self.mixer + missed2 + escaped
        indices = symbols.astype(np.intp)
        # Frequency entry 0 spans the full range, as a correct prediction uses its whole component.
        frequency_indices = (indices + 1) * escaped
        weight = self.weights.take(component)
        start = self.part_starts.take(component) + weight * self._starts.take(
            frequency_indices
        )
        size = weight * self._frequencies.take(frequency_indices)

        self._order1[self._context1] = _update_entries(
            self._entry1, self._trust1, missed1, symbols
        )
        self._order2[self._context2] = _update_entries(
            self._entry2, self._trust2, missed2, symbols
        )
        self._context2 = (self._context1 * 40_503 + indices) & ((1 << CONTEXT_BITS) - 1)
        self._context1 = indices
        self._uncounted.append(indices)
        self._steps += 1
        is_power_of_two = self._steps.bit_count() == 1
        if is_power_of_two or self._steps % WEIGHT_STEPS == 0:
            self._wins += np.bincount(component, minlength=96).reshape(32, 3) - (
                self._wins >> 4
            )
            self._rescale_weights()
        if is_power_of_two or self._steps % FREQUENCY_STEPS == 0:
            self._counts += 16 * np.bincount(
                np.hstack(self._uncounted), None, len(self._counts)
            )
            self._uncounted.clear()
            self._rescale_frequencies()
        return start, size

    def symbols_at(self, points: np.ndarray) -> np.ndarray:
        """Look up the symbol whose order-0 interval contains each point."""
        if self._owners is None:
            widths = self._frequencies[1:].astype(np.intp)
            self._owners = np.repeat(np.arange(len(widths), dtype=np.int32), widths)
        return self._owners.take(points.view(np.int64), mode="clip")

    def _rescale_frequencies(self) -> None:
        frequencies = _scale_counts(self._counts, self.frequency_bits)
        self._frequencies = np.append(1 << self.frequency_bits, frequencies).astype(
            np.uint64
        )
        self._starts = np.append(0, lengths_to_offsets(frequencies)[:-1]).astype(
            np.uint64
        )
        self._owners = None

    def _rescale_weights(self) -> None:
        weights = _scale_counts(self._wins, WEIGHT_BITS)
        starts = (weights.cumsum(axis=1) - weights) << self.frequency_bits
        self.weights = weights.ravel().astype(np.uint64)
        self.part_starts = starts.ravel().astype(np.uint64)


def _scale_counts(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts proportionally to positive integers that sum to at most ``2**bits``."""
    budget = (1 << bits) - counts.shape[-1]
    return counts * budget // counts.sum(axis=-1, keepdims=True) + 1


def _update_entries(
    entries: np.ndarray, confidence: np.ndarray, missed: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    adjusted = entries + (~missed & (confidence < 3)) - missed
    return adjusted + (missed & (confidence == 0)) * (symbols * 4 - adjusted)


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each from 0 to ``MAX_TOKEN_ID``."""
    if not 0 <= ids.min() <= ids.max() <= MAX_TOKEN_ID:
        raise ValueError(f"token ids must lie between 0 and {MAX_TOKEN_ID}")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes = -(-len(ids) // IDS_PER_LANE)
    num_steps = -(-len(ids) // num_lanes)
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)

    model = _AdaptiveModel(int(is_present.sum()), num_lanes)
    precision = np.uint64(WEIGHT_BITS + model.frequency_bits)
    low = np.zeros(num_lanes, np.uint64)
    width = np.full(num_lanes, _FULL_RANGE)
    # Row r holds the r-th output word of every lane; ``cursor`` is each lane's next write position.
    words = np.zeros((num_steps + 2) * num_lanes, np.uint32)
    cursor = np.arange(num_lanes)
    for step_symbols in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        model.predict()
        start, size = model.advance(step_symbols)
        width >>= precision
        start *= width
        width *= size
        low += start
        carry_positions = cursor.take(np.flatnonzero(low < start))
        while len(carry_positions):
            carry_positions -= num_lanes
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0]
        renorm_lanes = np.flatnonzero(width < 1 << 32)
        positions = cursor.take(renorm_lanes)
        renorm_low = low.take(renorm_lanes)
        words[positions], cursor[renorm_lanes] = (
            renorm_low >> _WORD_BITS,
            positions + num_lanes,
        )
        low[renorm_lanes] = renorm_low << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[cursor], words[cursor + num_lanes] = low >> _WORD_BITS, low

    lengths = cursor // num_lanes + 2
    streams = words.reshape(-1, num_lanes).T[
        np.arange(num_steps + 2) < lengths[:, None]
    ]
    metadata = zlib.compress(
        lengths.astype("<u2").tobytes() + np.packbits(is_present).tobytes()
    )
    return (
        _HEADER.pack(len(ids), num_lanes, len(metadata))
        + metadata
        + streams.astype("<u4").tobytes()
    )


def decode_ids(encoded: bytes) -> np.ndarray:
    """Decompress the output of :func:`encode_ids` into an array of uint32 token ids."""
    num_ids, num_lanes, metadata_size = _HEADER.unpack_from(encoded)
    metadata = zlib.decompress(encoded[_HEADER.size : _HEADER.size + metadata_size])
    cursor = lengths_to_offsets(np.frombuffer(metadata, "<u2", num_lanes))[:-1]
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(metadata, np.uint8, offset=2 * num_lanes))
    )
    words = np.frombuffer(encoded, "<u4", offset=_HEADER.size + metadata_size).copy()

    model = _AdaptiveModel(len(alphabet), num_lanes)
    precision = np.uint64(WEIGHT_BITS + model.frequency_bits)
    # Offset of the code value from the lower bound of each lane's interval.
    code_offset = words[cursor].astype(np.uint64) << _WORD_BITS | words[cursor + 1]
    width = np.full(num_lanes, _FULL_RANGE)
    cursor += 2
    symbols = np.empty((-(-num_ids // num_lanes), num_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        width >>= precision
        point = code_offset // width
        order1_start, order0_start = (
            model.part_starts[component:].take(model.mixer) for component in (1, 2)
        )
        step_symbols[:] = model.symbols_at(
            (point - order0_start) // model.weights[2:].take(model.mixer)
        )
        step_symbols += (point < order0_start) * (model.guess1 - step_symbols)
        step_symbols += (point < order1_start) * (model.guess2 - step_symbols)
        start, size = model.advance(step_symbols)
        code_offset -= start * width
        width *= size
        renorm_lanes = np.flatnonzero(width < 1 << 32)
        positions = cursor.take(renorm_lanes)
        code_offset[renorm_lanes], cursor[renorm_lanes] = (
            code_offset.take(renorm_lanes) << _WORD_BITS | words.take(positions),
            positions + 1,
        )
        width[renorm_lanes] <<= _WORD_BITS
    return alphabet.astype(np.uint32).take(symbols.T.ravel()[:num_ids])

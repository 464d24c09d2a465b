"""Extracts numeric features of text structure that are independent of language and topic."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlens.llm.arrays import (
    get_bytes_and_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_starts,
    mix64,
)
from wardlens.llm.words import split_words

FEATURES = (
    "log_words",
    "word_length",
    "symbols_per_word",
    "digits_per_word",
    "capitals_per_word",
    "stops_per_word",
    "short_words",
    "long_words",
    "letterless_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "log_words_per_line",
    "finished_lines",
    "repeated_lines",
)

_PUNCTUATION_BYTES = np.frombuffer(b".,;:?", np.uint8)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per full text, or all zeros for a text with no words."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    feature_totals = [
        words.totals(feature) for feature in _compute_word_features(words.vocabulary)
    ]

    row_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes.astype(np.uint64)
    is_same_text = row_indices[:-2] == row_indices[2:]
    trigrams = mix64(mix64(codes[:-2] << np.uint64(32) | codes[1:-1]) + codes[2:])
    feature_totals += _compute_repetition_stats(row_indices, codes, len(texts))
    feature_totals += _compute_repetition_stats(
        row_indices[2:][is_same_text], trigrams[is_same_text], len(texts)
    )

    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_nonempty = np.asarray(pc.not_equal(lines, ""))
    lines = lines.filter(is_nonempty)
    line_row_indices = offsets_to_row_indices(np.asarray(line_lists.offsets))[
        is_nonempty
    ]
    line_counts = np.bincount(line_row_indices, minlength=len(texts)).clip(1)
    data, offsets = get_bytes_and_offsets(lines)
    punctuated_line_counts = np.bincount(
        line_row_indices, np.isin(data[offsets[1:] - 1], _PUNCTUATION_BYTES), len(texts)
    )
    line_codes = np.asarray(lines.dictionary_encode().indices)
    return np.column_stack(
        [
            np.log1p(word_counts),
            *(total / word_counts.clip(1) for total in feature_totals),
            np.log1p(word_counts / line_counts),
            punctuated_line_counts / line_counts,
            _compute_repetition_stats(line_row_indices, line_codes, len(texts))[0]
            / line_counts,
        ]
    )


def _compute_word_features(vocabulary: pa.Array) -> list[np.ndarray]:
    """Return each distinct word's contribution to the features that are averaged over words."""
    data, offsets = get_bytes_and_offsets(vocabulary)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_letter = is_upper | (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    is_punct = np.isin(data, _PUNCTUATION_BYTES)
    counts = [
        row_sums(mask, offsets)
        for mask in (~(is_letter | is_digit | is_punct), is_digit, is_upper, is_punct)
    ]
    length = np.asarray(pc.utf8_length(vocabulary))
    return [
        length,
        *counts,
        length <= 3,
        length >= 20,
        row_sums(is_letter, offsets) == 0,
    ]


def _compute_repetition_stats(
    row_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> list[np.ndarray]:
    """Return, per text, the number of duplicate values and the count of the most frequent value."""
    keys = np.sort(row_indices << 32 | values.astype(np.uint32))
    starts = find_run_starts(keys)
    group_rows = keys[starts] >> 32
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, group_rows, counts)
    return [np.bincount(group_rows, counts - 1, num_texts), max_counts]

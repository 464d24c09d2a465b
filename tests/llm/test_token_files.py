"""Tests for lossless token ID compression and corruption detection in token files."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    sort_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_folder
from wardlens.llm import jobs, range_coder, token_files
from wardlens.llm.range_coder import MAX_TOKEN_ID, decode_ids, encode_ids
from wardlens.llm.tokenization import resolve_tokenizer_path


@pytest.mark.parametrize("count", [1, 2, 511, 512, 513, 40_000])
@pytest.mark.parametrize("spread", [1, 2, 300, MAX_TOKEN_ID + 1])
def test_encode_decode_round_trip(count, spread):
    rng = np.random.default_rng(count)
    ids = np.where(rng.random(count) < 0.5, rng.integers(0, spread, count), spread - 1)
    assert decode_ids(encode_ids(ids)).tolist() == ids.tolist()


def test_rejects_out_of_range_token_id():
    with pytest.raises(ValueError, match="token ids must lie"):
        encode_ids(np.array([MAX_TOKEN_ID + 1]))


def test_each_context_order_compresses_patterns_missed_by_lower_orders():
    rng, count = np.random.default_rng(0), 200_000

    def bits_per_token(ids: np.ndarray) -> float:
        return 8 * len(encode_ids(ids)) / len(ids)

    assert bits_per_token(rng.integers(0, 256, count)) == pytest.approx(8, abs=0.3)
    assert bits_per_token(rng.geometric(0.1, count)) == pytest.approx(4.69, abs=0.4)
    # Predicting the next ID takes one ID of context for a repeated permutation, two for repeated noise.
    assert bits_per_token(np.resize(rng.permutation(251), count)) < 0.4
    assert bits_per_token(np.resize(rng.integers(0, 256, 3_000), count)) < 1.5


def test_detects_bit_flips_and_truncated_blocks():
    block = token_files.pack_block(
        pa.array([5, None]), np.array([2, 1]), np.array([7, 1, 1])
    )
    assert token_files.unpack_block(block)[0].to_pylist() == [5, None]
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 4]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [*bit_flipped_blocks, block[:-1], b""]:
        with pytest.raises(token_files.CorruptBlockError):
            token_files.unpack_block(corrupt_block)


def test_edge_case_documents_round_trip_in_order_across_shards_and_blocks(
    spark, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (i, random_text(rng, 80)) for i in rng.sample(range(10, 10_000), 150)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    token_files.write_token_files(
        docs_df, output, resolve_tokenizer_path(jobs.TOKENIZER_FILE), 1, block_ids=1_000
    )
    blocks_df = spark.read.parquet(output)
    assert blocks_df.count() > blocks_df.select("shard").distinct().count() > 1

    stored_rows = token_files.read_token_files(spark, output).orderBy("start").collect()
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows]
    assert sort_rows(zip([row.doc_id for row in stored_rows], ids)) == sort_rows(
        zip(
            [doc_id for doc_id, _ in rows],
            reference_token_ids([text for _, text in rows], 1),
        )
    )
    assert [row.doc_id for row in stored_rows] == sorted(i for i, _ in rows if i) + [
        None
    ] * 3
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, ids))
    ).tolist()


def test_sample_index_checksums_match_uncompressed_ids(spark):
    folder = get_sample_folder("sf0.001")
    docs = collect_sorted_rows(
        jobs.read_table(spark, folder, "documents"), "doc_id", "text"
    )
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        docs, reference_token_ids([text for _, text in docs], 1)
    ):
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert collect_sorted_rows(jobs.token_file_index(spark, folder)) == expected


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, output):
    write_args = (
        make_documents_df(spark, []),
        output,
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        1,
    )
    token_files.write_token_files(*write_args)
    assert token_files.read_token_files(spark, output).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(*write_args)


def test_each_lane_matches_scalar_range_coder_with_same_model():
    lanes = (
        np.random.default_rng(6)
        .zipf(1.5, (3, range_coder.IDS_PER_LANE))
        .astype(np.int32)
        % 20
    )
    model = range_coder._AdaptiveModel(20, 3)
    lows = [0] * 3
    widths = [2**64 - 1] * 3
    word_counts = [2] * 3
    for symbols in lanes.T:
        model.predict()
        for lane, (start, size) in enumerate(
            np.transpose(model.advance(symbols)).tolist()
        ):
            unit = widths[lane] >> range_coder.WEIGHT_BITS + model.frequency_bits
            shift = 32 * (unit * size < 2**32)
            lows[lane], widths[lane] = (
                lows[lane] + unit * start << shift,
                unit * size << shift,
            )
            word_counts[lane] += shift // 32
    expected_bytes = b"".join(
        low.to_bytes(4 * count, "big") for low, count in zip(lows, word_counts)
    )
    assert encode_ids(lanes.ravel()).endswith(
        np.frombuffer(expected_bytes, ">u4").astype("<u4").tobytes()
    )

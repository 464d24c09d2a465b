"""Tests that the multi-hop shuffle delivers every row with bounded fan-out and balanced partitions."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wardlens.llm.relay import ShuffleRelay

SCHEMA = pa.schema({"sender": pa.int64(), "receiver": pa.int64()})
FAN_OUT = 8


def group_by_keys(tables: list[pa.Table], *keys: str) -> dict[tuple, pa.Table]:
    combined = pa.concat_tables(tables).combine_chunks()
    indices_by_key = defaultdict(list)
    for row_index, key in enumerate(zip(*(combined[key].to_pylist() for key in keys))):
        indices_by_key[key].append(row_index)
    return {key: combined.take(indices) for key, indices in indices_by_key.items()}


@pytest.mark.parametrize(("size", "hops"), [(1, 1), (8, 1), (9, 2), (64, 2), (200, 3)])
def test_all_to_all_shuffle_has_bounded_fan_out_per_hop(size, hops):
    relay = ShuffleRelay(SCHEMA, "sender", "receiver", size, FAN_OUT)
    assert relay.hops == hops
    partitions = [
        pa.table([np.full(size, sender), np.arange(size)], SCHEMA)
        for sender in range(size)
    ]
    for hop in range(1, hops + 1):
        assert max(rows.num_rows for rows in partitions) <= 2 * size
        sent = [relay.pack(rows, hop) for rows in partitions]
        assert sum(messages.num_rows for messages in sent) <= FAN_OUT * size
        partitions = [
            relay.unpack(messages)
            for messages in group_by_keys(sent, "receivers", "senders").values()
        ]

    received = {
        key: relay.unpack(messages)
        for (key,), messages in group_by_keys(sent, "receivers").items()
    }
    assert sorted(received) == list(range(size))
    for receiver, rows in received.items():
        assert set(rows["receiver"].to_pylist()) == {receiver}
        assert sorted(rows["sender"].to_pylist()) == list(range(size))


def test_empty_table_round_trips():
    relay = ShuffleRelay(SCHEMA, "sender", "receiver", 100, FAN_OUT)
    assert relay.unpack(relay.pack(SCHEMA.empty_table())) == SCHEMA.empty_table()

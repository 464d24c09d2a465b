"""Multi-hop all-to-all shuffle that avoids one shuffle row per (sender, receiver) pair.

Rows with the same route are serialised into one envelope, and the fan-out caps the number of
envelopes per task. More receivers require more hops, as in a butterfly network: each hop widens the
sender range and narrows the receiver range by the same factor. Each intermediate group therefore
holds about as much data as a single sender.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wardlens.llm.arrays import find_run_starts
from wardlens.operators.relational import get_shuffle_partitions

FAN_OUT = 512

# An envelope holds the serialised rows from one range of senders to one range of receivers.
ENVELOPE_SCHEMA = "receivers long, senders long, rows binary"


class ShuffleRelay:
    """Routes rows by their ``sender`` and ``receiver`` columns, which hold zero-based ids."""

    def __init__(
        self,
        schema: pa.Schema,
        sender: str,
        receiver: str,
        receivers: int,
        fan_out: int = FAN_OUT,
    ):
        if fan_out < 2:
            raise ValueError("a relay needs a fan-out of 2 or more")
        self._schema = schema
        self._sender = sender
        self._receiver = receiver
        self.hops = next(
            hops for hops in itertools.count(1) if fan_out**hops >= receivers
        )
        self._radix = next(
            radix for radix in itertools.count(1) if radix**self.hops >= receivers
        )

    def pack(self, rows: pa.Table, hop: int = 1) -> pa.Table:
        """Serialise one sender's rows, or an intermediate group's on later hops, into envelopes."""
        rows = (
            rows.select(self._schema.names).cast(self._schema).sort_by(self._receiver)
        )
        receivers = rows[self._receiver].to_numpy() // self._radix ** (self.hops - hop)
        run_starts = find_run_starts(receivers)
        payloads = [
            pa.concat_batches(rows[start:end].to_batches()).serialize().to_pybytes()
            for start, end in itertools.pairwise([*run_starts.tolist(), rows.num_rows])
        ]
        return pa.table(
            {
                "receivers": receivers[run_starts],
                "senders": rows[self._sender].to_numpy()[run_starts]
                // self._radix**hop,
                "rows": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, envelopes: pa.Table) -> pa.Table:
        """Deserialise envelopes into rows. Row order is not guaranteed."""
        payloads = envelopes["rows"].to_pylist()
        batches = [
            pa.ipc.read_record_batch(pa.py_buffer(payload), self._schema)
            for payload in payloads
        ]
        return pa.Table.from_batches(batches, self._schema).combine_chunks()

    def deliver(self, envelopes_df: DataFrame) -> GroupedData:
        """Shuffle the senders' envelopes through all hops and return them grouped by receiver."""
        num_partitions = get_shuffle_partitions(envelopes_df)

        def shuffle_hop(envelopes_df: DataFrame, hop: int) -> DataFrame:
            def repack(group: pa.Table) -> pa.Table:
                return self.pack(self.unpack(group), hop)

            partitioned_df = envelopes_df.repartition(
                num_partitions, "receivers", "senders"
            )
            return partitioned_df.groupBy("receivers", "senders").applyInArrow(
                repack, ENVELOPE_SCHEMA
            )

        for hop in range(2, self.hops + 1):
            envelopes_df = shuffle_hop(envelopes_df, hop)
        return envelopes_df.repartition(num_partitions, "receivers").groupBy(
            "receivers"
        )

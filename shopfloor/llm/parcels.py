"""Shuffle large numbers of small integer records as compressed batches (parcels) instead of one Spark row each.

With all-to-all routing, batches would shrink to single records as the data grows. Above a given fan-out, records are
therefore routed over several hops, as in a butterfly network. Each hop resolves one more digit of the address.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from shopfloor.llm.arrays import hash_pairs, run_offsets
from shopfloor.llm.workers import MAX_TASKS

PARCEL_SCHEMA = "node long, packed binary"

_NODES_PER_TASK = 2

type Address = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Network:
    """A butterfly network of ``base ** hops`` nodes distributed over ``tasks`` tasks. Records are matrix columns.

    An address is an unsigned integer. Records are routed through intermediate nodes chosen by the digits of the
    address's hash, and arrive in batches whose ``node`` is the address itself.
    """

    base: int
    hops: int
    tasks: int

    @classmethod
    def of(cls, nodes: int, fan_out: int, cores: int) -> "Network":
        """Build a network, capping the task count at what Spark can track. Tasks process their nodes sequentially."""
        hops = next(hops for hops in count(1) if fan_out**hops >= nodes)
        tasks = max(math.ceil(nodes / _NODES_PER_TASK), min(nodes, cores))
        return cls(math.ceil(nodes ** (1 / hops)), hops, min(tasks, MAX_TASKS))

    @property
    def nodes(self) -> int:
        return self.base**self.hops

    def send(
        self, records: np.ndarray, address_fn: Address, sender: int, hop: int = 1
    ) -> dict:
        """Group a node's outgoing records into one compressed batch per target node for the given hop."""
        targets = address_fn(records)
        if hop < self.hops:
            stride = self.base ** (self.hops - hop)
            targets = self._node_of(targets) // stride * stride + sender % stride
        order, targets = sort_small_keys(targets)
        offsets, records = run_offsets(targets), records.take(order, axis=1)
        payloads = [
            compress_records(records[:, start:end]) for start, end in pairwise(offsets)
        ]
        return {
            "node": targets[offsets[:-1]].view(np.int64),
            "packed": pa.array(payloads, pa.binary()),
        }

    def forward(
        self, batches_df: DataFrame, n_fields: int, address_fn: Address
    ) -> DataFrame:
        """Route batches produced by the first hop through the remaining hops."""

        def make_relay(hop: int) -> Callable[[pa.Table], pa.Table]:
            def relay(received: pa.Table) -> pa.Table:
                records = decompress_records(received["packed"].to_pylist(), n_fields)
                return pa.table(
                    self.send(records, address_fn, received["node"][0].as_py(), hop)
                )

            return relay

        for hop in range(2, self.hops + 1):
            batches_df = self.by_node(batches_df).applyInArrow(
                make_relay(hop), PARCEL_SCHEMA
            )
        return batches_df

    def by_node(self, batches_df: DataFrame) -> GroupedData:
        """Group batches by node, balancing tasks by node count, not bytes, as batches are small but compute-heavy."""
        keyed_df = batches_df.withColumn("node", batches_df["node"].cast("int"))
        return keyed_df.repartitionById(self.tasks, "node").groupBy("node")

    def _node_of(self, addresses: np.ndarray) -> np.ndarray:
        return (hash_pairs(addresses, addresses) >> 32) % self.nodes


def sort_small_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices and sorted keys. Keys must be unsigned and leave room for an index in 64 bits."""
    index_bits = len(keys).bit_length()
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & (1 << index_bits) - 1).view(np.int64), packed >> index_bits


def compress_records(records: np.ndarray) -> bytes:
    """Delta-encode records and compress them with Zstandard."""
    return zstandard.compress(np.diff(records, prepend=0).tobytes(), 1)


def decompress_records(payloads: list[bytes], n_fields: int) -> np.ndarray:
    parts = (
        np.frombuffer(zstandard.decompress(payload), np.int64)
        .reshape(n_fields, -1)
        .cumsum(axis=1)
        for payload in payloads
    )
    return np.concatenate([np.empty((n_fields, 0), np.int64), *parts], axis=1)

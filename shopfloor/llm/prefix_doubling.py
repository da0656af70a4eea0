"""Distributed prefix doubling (Manber and Myers, 1993) that discards unique suffixes (Dementiev et al., 2008).

Each position's initial rank is its first eight bytes. A round pairs each rank with the rank at a later offset, shuffles
and sorts the (position, rank, rank) triples, and assigns equal pairs the same new rank, which represents a prefix twice
as long. Positions with a unique pair are dropped. Iteration stops when none remain or the prefixes are long enough.
Finding repeats only requires grouping equal prefixes, so each group's rank is simply its smallest position.

Positions are stored in blocks of bounded size. Each block deduplicates its pairs before the shuffle, so a bucket
receives a passage at most once per block, however often it occurs. Triples are shuffled in compressed batches (see
``parcels``).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from shopfloor.llm.arrays import (
    hash_pairs,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from shopfloor.llm.parcels import (
    PARCEL_SCHEMA,
    Network,
    compress_records,
    sort_small_keys,
    decompress_records,
)
from shopfloor.llm.winnowing import WORD_BYTES, doubling_offsets, sliding_uint64_words
from shopfloor.llm.workers import map_partitions, iter_rows
from shopfloor.sources.folders import Scratch

REGION_SCHEMA = "text_id long, start long, affinity long, content binary"

# A position is bit-packed as (block id, offset in block), and a block id as (partition id, block index).
_POSITION_BITS = 26
_COUNT_BITS = 14
MAX_BLOCK_BYTES = 1 << _POSITION_BITS - 1

# Runs of up to 2 ** _RUN_BITS consecutive ranks go to the same bucket, which keeps their deltas regular.
_RUN_BITS = 12

# Maximum number of batches that a block or bucket is split into per hop.
_FAN_OUT = 2048

_BLOCK_SCHEMA = "block long, size long, regions binary, ranks binary"


@dataclass(frozen=True)
class DoublingRound:
    """A round that pairs ranks of ``depth``-byte prefixes ``offset`` apart. ``length`` is the target prefix length."""

    depth: int
    offset: int
    length: int
    network: Network

    def send_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Send each block's distinct rank pairs to their buckets, with the position of each pair's first occurrence."""
        for block in iter_rows(batches):
            positions, first, second = self._pairs(block.as_py())
            order, group_offsets = sort_pairs(first, second)
            distinct_idx = np.sort(order[group_offsets[:-1]])
            triples = np.stack(
                [positions[distinct_idx], first[distinct_idx], second[distinct_idx]]
            )
            yield self.network.send(
                triples,
                self.bucket_of,
                sender=xxh32_intdigest(block["regions"].as_py()),
            )

    def bucket_of(self, triples: np.ndarray) -> np.ndarray:
        _, first, second = triples
        return (_hash(first >> _RUN_BITS, second - first) >> 32) % self.network.nodes

    def rank_bucket(self, received: pa.Table) -> pa.Table:
        """Sort a bucket's pairs and send back the new rank of each pair that occurs in more than one block."""
        positions, first, second = decompress_records(received["packed"].to_pylist(), 3)
        order, group_offsets = sort_pairs(first, second)
        ranks = np.empty_like(positions)
        block_counts = np.diff(group_offsets)
        ranks[order] = np.repeat(
            np.where(
                block_counts > 1,
                np.minimum.reduceat(positions[order], group_offsets[:-1]),
                -1,
            ),
            block_counts,
        )
        rank_updates = np.stack([positions[ranks >= 0], ranks[ranks >= 0]])
        return pa.table(
            self.network.send(
                rank_updates, _extract_block_ids, sender=received["node"][0].as_py()
            )
        )

    def rerank_block(self, block_table: pa.Table, received: pa.Table) -> pa.Table:
        """Assign new ranks to a block's positions, dropping those whose pair is globally unique."""
        (block,) = block_table.to_pylist()
        positions, first, second = self._pairs(block)
        order, group_offsets = sort_pairs(first, second)
        group_ids = np.empty_like(order)
        group_ids[order] = offsets_to_row_indices(group_offsets)
        group_ranks = np.where(
            np.diff(group_offsets) > 1, positions[order[group_offsets[:-1]]], -1
        )
        shared_positions, shared_ranks = decompress_records(
            received["packed"].to_pylist(), 2
        )
        group_ranks[group_ids[np.searchsorted(positions, shared_positions)]] = (
            shared_ranks
        )
        ranks = group_ranks[group_ids]
        duplicates = np.stack([positions[ranks >= 0], ranks[ranks >= 0]])
        return pa.Table.from_pylist(
            [
                block
                | {"size": duplicates.shape[1], "ranks": compress_records(duplicates)}
            ]
        )

    def _pairs(self, block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return positions and their rank pairs. A full-length repeat needs a contiguous run of tied positions."""
        if self.depth == WORD_BYTES:
            offsets, _, _ = decompress_records([block["regions"]], 3)
            word_range_ends = np.append(offsets[1:], block["size"]) - WORD_BYTES + 1
            indices = concat_ranges(offsets, word_range_ends - self.offset)
            words = sliding_uint64_words(block["ranks"]).astype(np.int64)
            return (
                (block["block"] << _POSITION_BITS) + indices,
                words[indices],
                words[indices + self.offset],
            )
        positions, ranks = decompress_records([block["ranks"]], 2)
        run_bounds = _consecutive_run_offsets(positions)
        is_long_enough = np.diff(run_bounds) > self.length - self.depth
        indices = concat_ranges(
            run_bounds[:-1][is_long_enough],
            run_bounds[1:][is_long_enough] - self.offset,
        )
        return positions[indices], ranks[indices], ranks[indices + self.offset]


def repeated_spans(
    regions: DataFrame, length: int, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return spans (``text_id``, ``start``, ``end``) that exactly cover all repeated substrings of ``length`` bytes.

    ``regions`` must match ``REGION_SCHEMA``. Each region must be at least ``length`` bytes long, and any overlap
    between two regions must be shorter than that. Regions with similar ``affinity`` are co-located in a block, which
    reduces shuffle volume when their content is similar and does not affect the result.
    """
    sorted_df = regions.repartitionByRange(
        "affinity", "text_id", "start"
    ).sortWithinPartitions("affinity")
    blocks_df = scratch.store(
        "blocks",
        map_partitions(
            sorted_df,
            partial(_build_initial_blocks, block_bytes=block_bytes),
            _BLOCK_SCHEMA,
        ),
    )
    depth = WORD_BYTES
    for offset in doubling_offsets(depth, length):
        n_candidates = blocks_df.agg(F.sum("size")).first()[0]
        if not n_candidates:
            break
        network = Network.of(
            n_candidates // block_bytes + 1,
            _FAN_OUT,
            regions.sparkSession.sparkContext.defaultParallelism,
        )
        blocks_df = scratch.store(
            "blocks",
            _run_doubling_round(
                blocks_df, DoublingRound(depth, offset, length, network)
            ),
        )
        depth += offset
    return map_partitions(
        blocks_df, partial(_spans, length=length), "text_id long, start long, end long"
    )


def sort_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal pairs together, and the offsets of those groups.

    Sorting by hash is several times faster than sorting by both keys, which is only needed on a hash collision.
    """
    order, hashes = sort_small_keys(_hash(first, second) >> len(first).bit_length())
    group_offsets = run_offsets(first[order], second[order])
    if (hashes[group_offsets[1:-1]] == hashes[group_offsets[1:-1] - 1]).any():
        order = np.lexsort((second, first))
        group_offsets = run_offsets(first[order], second[order])
    return order, group_offsets


def _run_doubling_round(blocks_df: DataFrame, step: DoublingRound) -> DataFrame:
    network = step.network
    blocks_df = blocks_df.repartition(network.tasks, "block")
    triples_df = network.forward(
        map_partitions(blocks_df, step.send_pairs, PARCEL_SCHEMA), 3, step.bucket_of
    )
    rank_updates_df = network.by_node(triples_df).applyInArrow(
        lambda received: step.rank_bucket(received), PARCEL_SCHEMA
    )
    rank_updates_df = network.forward(
        rank_updates_df, 2, _extract_block_ids
    ).repartition(network.tasks, "node")
    cogrouped = blocks_df.groupBy("block").cogroup(rank_updates_df.groupBy("node"))
    return cogrouped.applyInArrow(
        lambda block_table, received: step.rerank_block(block_table, received),
        _BLOCK_SCHEMA,
    ).filter("size > 0")


def _extract_block_ids(answers: np.ndarray) -> np.ndarray:
    return answers[0].view(np.uint64) >> _POSITION_BITS


def _build_initial_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[dict]:
    """Build the blocks for the first round, using the raw bytes as the initial ranks."""
    first_block_id = TaskContext.get().partitionId() << _COUNT_BITS
    for block_idx, regions in enumerate(_batch_regions(batches, block_bytes)):
        if block_idx >> _COUNT_BITS:
            raise ValueError(
                "a partition holds too many blocks; use more shuffle partitions or larger blocks"
            )
        offsets = lengths_to_offsets([len(region["content"]) for region in regions])
        source_locations = [
            [region[name] for region in regions] for name in ("text_id", "start")
        ]
        yield {
            "block": [first_block_id + block_idx],
            "size": offsets[-1:],
            "regions": [compress_records(np.array([offsets[:-1], *source_locations]))],
            "ranks": [b"".join(region["content"] for region in regions)],
        }


def _batch_regions(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[dict]]:
    regions, size = [], 0
    for row in iter_rows(batches):
        regions.append(row.as_py())
        size += len(regions[-1]["content"])
        if size >= block_bytes:
            yield regions
            regions, size = [], 0
    if regions:
        yield regions


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    for block in iter_rows(batches):
        positions, _ = decompress_records([block["ranks"].as_py()], 2)
        offsets, text_ids, region_starts = decompress_records(
            [block["regions"].as_py()], 3
        )
        run_bounds = _consecutive_run_offsets(positions)
        local_positions = positions[run_bounds[:-1]] & (1 << _POSITION_BITS) - 1
        region_idx = np.searchsorted(offsets, local_positions, side="right") - 1
        span_starts = region_starts[region_idx] + local_positions - offsets[region_idx]
        yield {
            "text_id": text_ids[region_idx],
            "start": span_starts,
            "end": span_starts + np.diff(run_bounds) - 1 + length,
        }


def _consecutive_run_offsets(positions: np.ndarray) -> np.ndarray:
    return run_offsets(positions - np.arange(len(positions)))


def _hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs, mixing all bits of both values because texts often differ only in the high bytes of a word."""
    first = first.view(np.uint64)
    second = second.view(np.uint64)
    return hash_pairs(hash_pairs(first, second), second >> 32)

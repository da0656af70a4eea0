"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1995). In each round, a queue is
credited with its share of one sequence and emits as many whole tokens as its credit covers. The unused credit (the
deficit) carries over to the next round. The resulting token stream is split into fixed-length sequences.

The deficits after any number of rounds depend only on the shares, so each partition can compute the exact scheduler
state at its own starting offset without waiting for other partitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
    to_lists,
)
from shopfloor.llm.vocabularies import load_tokenizer
from shopfloor.llm.words import TOKEN_ID
from shopfloor.llm.workers import map_batches, text_bytes
from shopfloor.operators.ordering import running_totals
from shopfloor.sources.folders import materialize

# Credit uses fixed-point integers so that every partition computes identical deficits.
CREDIT_PER_TOKEN = 1 << 16

_PIECE_SCHEMA = "id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Schedule for queues of ``sizes`` tokens that get ``quanta`` credit per round and emit multiples of ``grain``."""

    sizes: np.ndarray
    quanta: np.ndarray
    grain: int

    @classmethod
    def sharing(
        cls, tokens_per_round: int, sizes: list[int], weights: list[float], grain: int
    ) -> "DeficitRoundRobin":
        shares = np.array(weights, float) / (sum(weights) or 1)
        quanta = np.maximum(np.ceil(shares * tokens_per_round * CREDIT_PER_TOKEN), 1)
        return cls(np.array(sizes, np.int64), quanta.astype(np.int64), grain)

    @property
    def price(self) -> int:
        """The credit required to emit ``grain`` tokens."""
        return self.grain * CREDIT_PER_TOKEN

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens a queue has emitted after ``rounds`` rounds, from its total credit minus its deficit."""
        credit = (
            np.minimum(rounds, self.round_of(queue, self.sizes[queue]) + 1)
            * self.quanta[queue]
        )
        deficit = credit % self.price
        return np.minimum((credit - deficit) // CREDIT_PER_TOKEN, self.sizes[queue])

    def round_of(self, queues: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which the token at each queue position is emitted."""
        return ((positions // self.grain + 1) * self.price - 1) // self.quanta[queues]

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split queue ranges at round-robin turn boundaries, returning each segment's range index, start and end."""
        # A queue whose quantum covers fewer than ``grain`` tokens skips rounds, then emits ``grain`` tokens per turn.
        turn_credit = np.maximum(self.quanta[queues], self.price)
        first_turn, last_turn = (
            ((positions // self.grain + 1) * self.price - 1) // turn_credit
            for positions in (starts, ends - 1)
        )
        range_idx = np.repeat(np.arange(len(starts)), last_turn + 1 - first_turn)
        turn = concat_ranges(first_turn, last_turn + 1)
        turn_starts, turn_ends = (
            n_turns * turn_credit[range_idx] // self.price * self.grain
            for n_turns in (turn, turn + 1)
        )
        return (
            range_idx,
            np.maximum(turn_starts, starts[range_idx]),
            np.minimum(turn_ends, ends[range_idx]),
        )

    def stream_places(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each queue position to its offset in the interleaved token stream of all queues."""
        rounds = self.round_of(queues, positions)
        stream_offsets = positions.copy()
        for other_queue in range(len(self.sizes)):
            stream_offsets += np.where(
                queues == other_queue,
                0,
                self.sent(other_queue, rounds + (other_queue < queues)),
            )
        return stream_offsets


def pack_sequences(
    docs_df: DataFrame,
    tokenizer_path: str,
    eod_id: int,
    sequence_tokens: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    grain: int = 1,
    max_queues: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Tokenize each document, append ``eod_id``, and split it into pieces assigned to positions in sequences.

    Each piece has its document's id, source and ``doc_tokens``, its ``start`` in the document, ``length``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` as little-endian 32-bit integers. Only the last sequence
    can be short. Queues are served in name order, and their documents are ordered by id with ties broken by content,
    so the result does not depend on partitioning.

    ``weights`` are the target proportions. The key None refers to a final catch-all queue for null and unlisted
    sources. When a queue is exhausted, the others share its capacity; no token is dropped or duplicated. Without
    weights, the ``max_queues`` largest sources and the catch-all queue keep their corpus proportions, so none is
    exhausted early. A larger ``grain`` gives longer pieces, but proportions then hold only across several sequences.

    Null and empty texts produce only ``eod_id``. Rows with a null id are included, duplicate rows are each packed
    once, and a long text spans as many sequences as needed. Empty input produces no pieces.
    """
    if min(sequence_tokens, grain) < 1:
        raise ValueError("sequences and grains hold at least one token")
    stored_id = np.min_scalar_type(max(load_tokenizer(tokenizer_path).size - 1, eod_id))
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(source_col).cast("string").alias("source"),
        text_bytes(text_col).alias("text"),
    )
    encoded_df = materialize(
        _tokenize_documents(texts_df, tokenizer_path, eod_id, stored_id)
    )

    sources = sorted(
        weights.keys() - {None}
        if weights
        else _get_largest_sources(encoded_df, max_queues)
    )
    source_position = F.array_position(
        F.lit(sources).cast("array<string>"), F.col("source")
    )
    queued_df = encoded_df.withColumn(
        "queue",
        F.when(source_position > 0, source_position - 1).otherwise(len(sources)),
    )
    tokens_by_queue = dict(
        queued_df.groupBy("queue").agg(F.sum("doc_tokens")).collect()
    )
    queue_sizes = [tokens_by_queue.get(queue, 0) for queue in range(len(sources) + 1)]
    queue_weights = (
        _get_source_weights([*sources, None], queue_sizes, weights)
        if weights
        else queue_sizes
    )
    schedule = DeficitRoundRobin.sharing(
        sequence_tokens, queue_sizes, queue_weights, grain
    )

    order_cols = ["queue", "id", "content", "row"]
    cumulative_df = running_totals(
        queued_df.select(*order_cols, "doc_tokens"),
        order_cols,
        {"through": F.col("doc_tokens")},
    )
    positioned_df = encoded_df.drop("content").join(
        cumulative_df.select("row", "queue", "through").hint("shuffle_hash"), "row"
    )
    split_batch = partial(
        _cut, schedule=schedule, sequence_tokens=sequence_tokens, stored_id=stored_id
    )
    return map_batches(positioned_df, split_batch, _PIECE_SCHEMA).withColumnsRenamed(
        {"id": id_col, "source": source_col}
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate pieces into ``sequence_id``, ``n_tokens`` and ``ids``, padded unless the length is a power of two."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))

    def concat_and_pad(batch: pa.RecordBatch) -> dict:
        sequences = [
            np.frombuffer(b"".join(parts), TOKEN_ID)
            for parts in batch["parts"].to_pylist()
        ]
        lengths = np.array([len(ids) for ids in sequences])
        offsets = lengths_to_offsets(
            np.where(np.bitwise_count(lengths) == 1, lengths, sequence_tokens)
        )
        ids = np.full(offsets[-1], pad_id, np.int32)
        ids[concat_ranges(offsets[:-1], offsets[:-1] + lengths)] = np.concatenate(
            sequences
        )
        return {
            "sequence_id": batch["sequence_id"],
            "n_tokens": lengths,
            "ids": to_lists(ids, offsets),
        }

    grouped_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces["ids"].alias("parts")
    )
    return map_batches(
        grouped_df, concat_and_pad, "sequence_id long, n_tokens long, ids array<int>"
    )


def _tokenize_documents(
    texts_df: DataFrame, tokenizer_path: str, eod_id: int, stored_id: np.dtype
) -> DataFrame:
    """Encode documents as token ids in the smallest dtype that fits. Once materialized, ``row`` is a unique key."""

    def encode(batch: pa.RecordBatch) -> dict:
        ids, offsets = load_tokenizer(tokenizer_path).encode(batch["text"])
        lengths = np.diff(offsets) + 1
        ids_with_eod = to_binary(
            np.insert(ids.astype(stored_id), offsets[1:], eod_id),
            lengths_to_offsets(lengths),
        )
        return {
            "id": batch["id"],
            "source": batch["source"],
            "doc_tokens": lengths,
            "ids": ids_with_eod,
        }

    encoded_df = map_batches(
        texts_df, encode, "id long, source string, doc_tokens long, ids binary"
    )
    return encoded_df.withColumns(
        {"content": F.xxhash64("source", "ids"), "row": F.monotonically_increasing_id()}
    )


def _get_largest_sources(encoded_df: DataFrame, limit: int) -> list[str]:
    sizes_df = (
        encoded_df.filter(F.col("source").isNotNull())
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
    )
    return [
        row.source for row in sizes_df.orderBy(F.desc("tokens"), "source").take(limit)
    ]


def _get_source_weights(
    sources: list[str | None], sizes: list[int], weights: Mapping[str | None, float]
) -> list[float]:
    nonempty_sources = [name for name, size in zip(sources, sizes, strict=True) if size]
    if unweighted_sources := [
        name for name in nonempty_sources if weights.get(name, 0) <= 0
    ]:
        raise ValueError(
            f"sources with documents need a positive weight (None stands for the unlisted): {unweighted_sources}"
        )
    return [weights[name] if name in nonempty_sources else 0 for name in sources]


def _cut(
    batch: pa.RecordBatch,
    schedule: DeficitRoundRobin,
    sequence_tokens: int,
    stored_id: np.dtype,
) -> dict:
    """Split documents at their queue's turn boundaries, then at sequence boundaries."""
    queues = batch["queue"].to_numpy()
    doc_ends = batch["through"].to_numpy() - lengths_to_offsets(schedule.sizes)[queues]
    doc_starts = doc_ends - batch["doc_tokens"].to_numpy()
    doc_idx, starts, ends = schedule.turns(queues, doc_starts, doc_ends)
    stream_starts = schedule.stream_places(queues[doc_idx], starts)
    stream_ends = stream_starts + ends - starts

    first_seq = stream_starts // sequence_tokens
    last_seq = (stream_ends - 1) // sequence_tokens
    segment_idx = np.repeat(np.arange(len(doc_idx)), last_seq + 1 - first_seq)
    sequence_ids = concat_ranges(first_seq, last_seq + 1)
    piece_starts = np.maximum(
        stream_starts[segment_idx], sequence_ids * sequence_tokens
    )
    lengths = (
        np.minimum(stream_ends[segment_idx], (sequence_ids + 1) * sequence_tokens)
        - piece_starts
    )
    ids = from_binary(batch["ids"])[0].view(stored_id).astype(TOKEN_ID)
    return {
        name: batch[name].take(doc_idx[segment_idx])
        for name in ("id", "source", "doc_tokens")
    } | {
        "start": (starts - doc_starts[doc_idx] - stream_starts)[segment_idx]
        + piece_starts,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_tokens,
        "ids": to_binary(ids, lengths_to_offsets(lengths)),
    }

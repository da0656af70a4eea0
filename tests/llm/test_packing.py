"""Test sequence packing against a sequential deficit round-robin simulation and by reconstructing the documents."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers

from shopfloor.llm import jobs
from shopfloor.llm.packing import DeficitRoundRobin, assemble_sequences, pack_sequences
from tests.llm.texts import generate_prose
from tests.rows import collect_sorted


def simulate_schedule(schedule: DeficitRoundRobin) -> list[tuple[int, int]]:
    stream = []
    offsets = [0] * len(schedule.sizes)
    deficits = [0] * len(schedule.sizes)
    while len(stream) < schedule.sizes.sum():
        for queue, size in enumerate(schedule.sizes):
            num_blocks, deficits[queue] = divmod(
                deficits[queue] + schedule.quanta[queue], schedule.price
            )
            end = min(offsets[queue] + num_blocks * schedule.grain, size)
            stream += [(queue, position) for position in range(offsets[queue], end)]
            offsets[queue] = end
    return stream


def group_by_sequence(pieces: list) -> list[list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.length > 0
        sequences[piece.sequence_id].append(piece)
    assert list(sequences) == list(range(len(sequences)))
    return list(sequences.values())


def count_tokens(sequence: list, source: str | None = None) -> int:
    return sum(piece.length for piece in sequence if source in (None, piece.source))


@pytest.mark.parametrize("grain", [1, 8])
@pytest.mark.parametrize("weights", [[700, 0, 290, 10], [1, 1, 5, 0.01]])
def test_span_scheduling_matches_sequential_algorithm(weights, grain):
    schedule = DeficitRoundRobin.sharing(32, [700, 0, 290, 10], weights, grain)
    queues, starts, ends = np.array(
        [(0, 0, 1), (0, 1, 333), (0, 333, 700), (2, 0, 290), (3, 0, 3), (3, 3, 10)]
    ).T
    span_indices, starts, ends = schedule.turns(queues, starts, ends)
    turns = zip(
        queues[span_indices],
        starts,
        ends,
        schedule.stream_places(queues[span_indices], starts),
        strict=True,
    )
    actual = sorted(
        (offset + n, (queue, start + n))
        for queue, start, end, offset in turns
        for n in range(end - start)
    )
    assert actual == list(enumerate(simulate_schedule(schedule)))


def test_job_packs_each_token_once_and_mixes_sources_proportionally(
    spark, sample_dir, sample_texts, byte_tokenizer
):
    tokenizer = tokenizers.Tokenizer.from_file(byte_tokenizer)
    pieces = jobs.packed_pieces(spark, sample_dir).collect()
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in sample_texts.items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[piece.doc_id][piece.start : packed_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}

    *full_sequences, last_sequence = group_by_sequence(pieces)
    assert {count_tokens(sequence) for sequence in full_sequences} == {
        2048
    } and count_tokens(last_sequence) <= 2048
    for source in {piece.source for piece in pieces}:
        expected_tokens = 2048 * count_tokens(pieces, source) / count_tokens(pieces)
        assert all(
            abs(count_tokens(sequence, source) - expected_tokens) < 20
            for sequence in full_sequences
        )


def test_weights_apply_until_source_is_exhausted_regardless_of_partitioning(
    cluttered, byte_tokenizer, as_if_large
):
    rng = random.Random(1)
    rows = [(i, generate_prose(rng, 40), "ab"[i % 2]) for i in range(40)]
    docs = cluttered(rows, "doc_id long, text string, source string")
    weights = {"a": 3, "b": 1}
    pieces, repartitioned_pieces = (
        pack_sequences(df, byte_tokenizer, 1, 64, weights).collect()
        for df in (docs, docs.repartition(3))
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    source_a_counts = [
        count_tokens(sequence, "a") for sequence in group_by_sequence(pieces)
    ]
    exhausted_index = sum(source_a_counts) // 48
    assert set(source_a_counts[:exhausted_index]) == {48} and set(
        source_a_counts[exhausted_index + 1 :]
    ) == {0}
    with pytest.raises(ValueError, match="positive weight"):
        pack_sequences(docs, byte_tokenizer, 1, 64, {"a": 1})


def test_packs_all_edge_case_rows(cluttered, byte_tokenizer):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "one", "b"),
        (3, "two", "c"),
        (3, "two", "c"),
    ]
    docs = cluttered(
        [*rows, (4, " long" * 9000, "a")], "doc_id long, text string, source string"
    )
    pieces = pack_sequences(docs, byte_tokenizer, 1, 100, max_queues=2).collect()
    packed_counts = Counter()
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {1: 1, 2: 1, None: 2, 3: 4, 4: 9001}
    assert [count_tokens(sequence) for sequence in group_by_sequence(pieces)] == [
        100
    ] * 90 + [9]
    assert pack_sequences(docs.limit(0), byte_tokenizer, 1).collect() == []


def test_pads_sequences_unless_length_is_power_of_two(frame):
    pieces = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in pieces
    ]
    sequences = assemble_sequences(
        frame(rows, "sequence_id long, offset long, ids binary"),
        pad_id=0,
        sequence_tokens=6,
    )
    assert collect_sorted(sequences) == [
        (0, 3, [5, 6, 7, 0, 0, 0]),
        (1, 4, [1, 2, 3, 4]),
    ]

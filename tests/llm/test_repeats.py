"""Test repeated-passage detection against a brute-force count of sliding windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm import jobs, prefix_doubling, winnowing
from shopfloor.llm.parcels import Network, decompress_records
from shopfloor.llm.repeats import mark_repeats, remove_repeats
from tests.llm.texts import generate_prose
from tests.rows import collect_sorted, listed


def find_repeats_brute_force(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the maximal repeated spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[start : start + length]
        for text in encoded
        for start in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        is_repeated = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                is_repeated[start : start + length] = True
        spans = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
        results.append(
            (
                list(map(tuple, spans.tolist())),
                np.frombuffer(text, np.uint8)[~is_repeated[:-1]].tobytes(),
            )
        )
    return results


def generate_overlapping_texts(rng: random.Random, length: int) -> list[str | None]:
    """Generate excerpts of one passage sized below, at and above ``length``, plus periodic, duplicate and long texts."""
    passage = generate_prose(rng, 3 * length)
    duplicate = generate_prose(rng, length)
    long_text = generate_prose(rng, 6000)
    texts = [
        None,
        "",
        "short",
        "short",
        duplicate,
        duplicate,
        "z" * length,
        "y" * (length + 1),
        "ab" * length,
    ]
    texts += [
        long_text,
        long_text[1000:30_000],
        duplicate[: length // 2],
        duplicate[length // 2 : length],
    ]
    for _ in range(60):
        starts = rng.sample(range(len(passage)), rng.randint(1, 3))
        slices = ((start, length + rng.randint(-length // 8, 3)) for start in starts)
        texts.append(
            generate_prose(rng, rng.randrange(3)).join(
                passage[start : start + size] for start, size in slices
            )
        )
    for size in (length - 1, length, length + 1):
        shared = "".join(rng.choices("0123456789", k=size))
        texts += [f"<{shared}>", f"[{shared}]"]
    return [*texts, "".join(rng.choices("01", k=3000))]


@pytest.mark.parametrize(
    ("length", "block_bytes", "fan_out"), [(19, 512, 6), (200, 4096, 100)]
)
def test_spans_match_brute_force_across_blocks(
    cluttered, as_if_large, monkeypatch, length, block_bytes, fan_out
):
    monkeypatch.setattr(prefix_doubling, "_FAN_OUT", fan_out)
    texts = generate_overlapping_texts(random.Random(length), length)
    marked_df = mark_repeats(cluttered(enumerate(texts)), length, block_bytes)
    rows = listed(marked_df.orderBy("doc_id"), "repeated_spans", "kept_bytes")
    assert [
        ([tuple(span.values()) for span in spans], kept_bytes)
        for spans, kept_bytes in rows
    ] == find_repeats_brute_force(texts, length)


def test_window_anchors_are_position_independent():
    rng = random.Random(1)
    text = generate_prose(rng, 6000).encode()
    anchors, starts, ends, _ = winnowing.compute_anchor_spans(text, 200)
    assert (starts[0], ends[-1]) == (0, len(text)) and (
        starts[1:] == ends[:-1] - 199
    ).all()
    for start in rng.sample(range(len(text) - 199), 300):
        assert (
            winnowing.compute_anchor_spans(text[start : start + 200], 200)[0]
            == anchors[starts <= start][-1]
        )


def test_send_respects_fan_out_limit():
    network = Network.of(nodes=10**6, fan_out=128, cores=8)
    records = np.arange(50_000)[None]
    messages = network.send(records, lambda batch: batch[0].view(np.uint64), sender=7)
    assert network.hops == 3 and len(messages["node"]) == 100
    assert (
        sorted(decompress_records(messages["packed"].to_pylist(), 1)[0])
        == records[0].tolist()
    )


def test_task_count_scales_with_nodes_up_to_limit():
    networks = [
        Network.of(n_nodes, fan_out=2048, cores=8) for n_nodes in (3, 10, 1000, 10**8)
    ]
    assert [network.tasks for network in networks] == [3, 8, 500, 100_000]
    assert networks[-1].nodes >= 10**8


def test_sort_pairs_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        prefix_doubling, "_hash", lambda first, second: np.zeros(len(first), np.uint64)
    )
    order, group_offsets = prefix_doubling.sort_pairs(
        np.array([1, 2, 1, 1, 2]), np.array([7, 7, 8, 7, 7])
    )
    assert [group.tolist() for group in np.split(order, group_offsets[1:-1])] == [
        [0, 3],
        [2],
        [1, 4],
    ]


def test_job_reports_sizes_and_digests(spark, corpus, sample_texts):
    texts = [*list(sample_texts.values())[:150], None]
    report_df = jobs.repeated_passages(
        spark, corpus(documents={"doc_id": range(len(texts)), "text": texts})
    )
    expected = []
    for doc_id, (spans, kept_bytes) in enumerate(find_repeats_brute_force(texts, 200)):
        n_bytes = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert collect_sorted(report_df) == expected
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(cluttered):
    shared = "0123456789abcdef"
    duplicate = "the same row, given twice"
    docs_df = cluttered(
        [
            (1, f"x{shared}é!"),
            (None, f"y{shared}è?"),
            (3, duplicate),
            (3, duplicate),
            (4, None),
            (5, ""),
        ]
    )
    deduped_df = remove_repeats(docs_df, min_bytes=16)
    assert deduped_df.columns == docs_df.columns
    expected = [(None, "y?"), (1, "x!"), (4, None), (5, "")]
    assert collect_sorted(deduped_df, "doc_id", "text", "spans") == [
        (*row, "extra") for row in expected
    ]
    assert remove_repeats(cluttered([])).collect() == []

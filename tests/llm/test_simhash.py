"""Test SimHash fingerprints, pivot search and connected components against brute-force references."""

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from shopfloor.llm import jobs, simhash
from shopfloor.llm.components import EDGE_SCHEMA, connected_components
from shopfloor.sources.folders import Scratch
from tests.llm.texts import (
    generate_edge_case_text,
    generate_prose,
    find_connected_components,
)
from tests.rows import collect_sorted, listed


def plain_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def is_within_hamming_distance(left: int, right: int, max_distance: int = 2) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def generate_clustered_fingerprints(rng: random.Random, count: int) -> list[int]:
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        for _ in range(count)
    )
    return (
        np.array(sorted({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64)
        .view(np.int64)
        .tolist()
    )


def test_fingerprint_is_independent_of_slice_size(monkeypatch):
    rng = random.Random(1)
    texts = [
        "",
        " \n",
        "one",
        "One  TWO",
        "a b c",
        "a b c d",
        *(generate_edge_case_text(rng, 80) for _ in range(60)),
    ]
    for slice_bytes in (1, 7, 1 << 18):
        monkeypatch.setattr(simhash, "_SLICE_BYTES", slice_bytes)
        assert [
            simhash.fingerprint(text.encode(), 3) % 2**64 for text in texts
        ] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize("distance", [1, 2, 4])
def test_pivot_search_finds_all_pairs_within_distance(distance):
    fingerprints = generate_clustered_fingerprints(random.Random(2), 500)
    matches = simhash.search_cells(
        np.array(fingerprints), np.array([0, 100, len(fingerprints)]), distance
    )
    pairs = [*combinations(fingerprints[:100], 2), *combinations(fingerprints[100:], 2)]
    assert set(map(frozenset, zip(*matches, strict=True))) == {
        frozenset(p) for p in pairs if is_within_hamming_distance(*p, distance)
    }


def test_splitting_oversized_cells_preserves_components(spark, frame, as_if_large):
    fingerprints = generate_clustered_fingerprints(random.Random(3), 400)
    with Scratch(spark) as scratch:
        edges = listed(
            simhash.find_similarity_edges(
                frame(zip(fingerprints), "fingerprint long"), 2, 100, scratch
            )
        )
    expected = find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*pair)
        ),
    )
    assert find_connected_components(fingerprints, edges) == expected
    assert 3 < len(set(expected.values())) < len(fingerprints) / 2


def test_connected_components_handles_long_paths_and_large_star_graphs(
    spark, frame, as_if_large
):
    nodes = random.Random(4).sample(range(-500, 500), 700)
    edges = [
        *pairwise(nodes[:200]),
        *((nodes[200], leaf) for leaf in nodes[201:690]),
        tuple(nodes[690:692]),
    ] * 2
    with Scratch(spark) as scratch:
        roots = listed(
            connected_components(
                frame([(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA), scratch
            )
        )
    assert sorted(roots) == sorted(
        entry
        for entry in find_connected_components(nodes, edges).items()
        if entry[0] != entry[1]
    )


def test_job_matches_brute_force(spark, corpus, sample_texts):
    texts = sample_texts | {
        1000 + doc_id: f"{sample_texts[doc_id]} with an ending" for doc_id in range(50)
    }
    data_dir = corpus(documents={"doc_id": list(texts), "text": list(texts.values())})
    fingerprints = {
        doc_id: plain_fingerprint(text) for doc_id, text in sorted(texts.items())
    }
    components = find_connected_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if is_within_hamming_distance(fingerprints[a], fingerprints[b])
        ),
    )
    assert collect_sorted(jobs.simhash_groups(spark, data_dir)) == [
        (d, f"{fingerprints[d]:016x}", components[d]) for d in fingerprints
    ]
    assert len(set(components.values())) < len(set(fingerprints.values()))


def test_deduplication_keeps_one_row_per_component(cluttered):
    long_text, duplicate_text, unique_text = (
        generate_prose(random.Random(seed), n_words)
        for seed, n_words in ((5, 100_000), (6, 50), (7, 50))
    )
    rows = [
        (9, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (5, None),
        (3, " "),
        (6, duplicate_text),
        (6, duplicate_text),
        (None, unique_text),
    ]
    docs_df = cluttered([*rows, (9, "a second text under one id")])
    expected_components = [
        (None, None),
        (None, 4),
        (3, 3),
        (4, 4),
        (5, 3),
        (6, 6),
        (6, 6),
        (9, 4),
        (9, 9),
    ]
    assert (
        collect_sorted(simhash.near_duplicates(docs_df), "doc_id", "component_id")
        == expected_components
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        rows[7],
        rows[4],
        rows[1],
        rows[5],
        (9, "a second text under one id"),
    ]
    assert simhash.drop_near_duplicates(cluttered([])).collect() == []

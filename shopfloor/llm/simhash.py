"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot-based filtering.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference between their
distances to any third one. A pair is therefore pruned if its distances to any fixed pivot differ by more than the
threshold, and the exact distance is computed only for the remaining candidates.

To distribute the search, distinct fingerprints are partitioned into cells. The bits are split into ``max_distance + 1``
bands, so a matching pair agrees on at least one whole band and shares that band's cell. Oversized cells are split
recursively on their remaining bits. No matching pair is missed, and no cell exceeds the size limit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.arrays import from_lists, offsets_to_row_indices
from shopfloor.llm.components import EDGE_SCHEMA, connected_components, build_star_edges
from shopfloor.llm.words import split_on_whitespace
from shopfloor.llm.workers import map_batches, unique_column_name, text_bytes
from shopfloor.sources.folders import Scratch, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(16)], np.uint64)

_SLICE_BYTES = 1 << 18


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_cell_size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``text_hash``, ``fingerprint``, ``group`` and ``component_id`` (the group's smallest id).

    Groups are the connected components of the graph linking fingerprints within Hamming distance ``max_distance``.
    Texts are never truncated. Null texts and texts with no words have fingerprint zero, so they share one group.
    Duplicate rows and rows with a null id are preserved; ``component_id`` is null only if every id in the group is
    null. Empty input returns no rows.
    """
    if (
        not 0 <= max_distance < FINGERPRINT_BITS
        or max_cell_size < 2**max_distance
        or shingle_words < 1
    ):
        raise ValueError(
            "need 0 <= max_distance < 64, max_cell >= 2 ** max_distance and shingle_words >= 1"
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> dict:
        fingerprints = [
            fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        return {
            "id": batch["id"],
            "text_hash": batch["text_hash"],
            "fingerprint": fingerprints,
        }

    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    doc_fingerprints = materialize(
        map_batches(
            texts, fingerprint_batch, "id long, text_hash long, fingerprint long"
        )
    )
    with Scratch(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.store(
            "distinct",
            doc_fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id")),
        )
        edges = find_similarity_edges(
            distinct_fingerprints.select("fingerprint"),
            max_distance,
            max_cell_size,
            scratch,
        )
        roots = connected_components(edges, scratch).toDF("fingerprint", "root")
        grouped = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
            "group", F.coalesce("root", "fingerprint")
        )
        grouped = scratch.store("grouped", grouped)
        component_ids = scratch.store(
            "leaders", grouped.groupBy("group").agg(F.min("id").alias("component_id"))
        )
        groups = materialize(
            grouped.join(component_ids, "group").select(
                "fingerprint", "group", "component_id"
            )
        )
    members = doc_fingerprints.join(groups, "fingerprint")
    return members.select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each ``near_duplicates`` group, preserving all columns.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an arbitrary one is
    kept.
    """
    key_col = unique_column_name(docs, "identity")
    members = near_duplicates(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    min_id_members = members.filter(F.col(id_col).eqNullSafe(F.col("component_id")))
    retained_keys = min_id_members.groupBy("group").agg(
        F.min(_row_key(id_col, F.col("text_hash"))).alias(key_col)
    )
    distinct_docs = docs.withColumn(
        key_col, _row_key(id_col, F.xxhash64(text_bytes(text_col)))
    ).dropDuplicates([key_col])
    return distinct_docs.join(retained_keys.select(key_col), key_col, "left_semi").drop(
        key_col
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the text's SimHash as a signed integer. A bit is set if it is set in over half the shingle hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def find_similarity_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_size: int, scratch: Scratch
) -> DataFrame:
    """Return edges giving the same connected components as all distinct fingerprint pairs within ``max_distance``."""
    members = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("fixed"))
    masks, leaf_members = [0], []
    for depth in count():
        members = _split_cells(members, masks, max_distance + 1)
        cell_sizes = members.groupBy("fixed", "cell").count().filter(F.col("count") > 1)
        cell_sizes = scratch.store(f"cells{depth}", cell_sizes)
        members = members.join(cell_sizes, ["fixed", "cell"])
        leaf_members.append(members.filter(F.col("count") <= max_cell_size))
        is_oversized = F.col("count") > max_cell_size
        masks = [
            row.fixed
            for row in cell_sizes.filter(is_oversized)
            .select("fixed")
            .distinct()
            .collect()
        ]
        if not masks:
            break
        members = scratch.store(
            f"crowded{depth}",
            members.filter(is_oversized).select("fingerprint", "fixed"),
        )

    def search_batch(batch: pa.RecordBatch) -> dict:
        return build_star_edges(
            *search_cells(*from_lists(batch["members"]), max_distance)
        )

    members = scratch.store("members", reduce(DataFrame.unionByName, leaf_members))
    cells = members.groupBy("fixed", "cell").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return map_batches(cells.select("members"), search_batch, EDGE_SCHEMA)


def search_cells(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs within ``max_distance`` in each cell.

    Rows are sorted by distance to the first pivot, so only a window of neighbouring rows needs to be scanned.
    """
    pivot_distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ PIVOTS
    ).astype(np.int8)
    sort_keys = (
        offsets_to_row_indices(offsets) * 2 * FINGERPRINT_BITS + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    sort_keys = sort_keys[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")

    pairs = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(sort_keys))
    for step in count(1):
        rows = rows[rows + step < window_ends[rows]]
        if not len(rows):
            return tuple(np.concatenate(pairs, axis=1))
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + step]).max(axis=1)
            <= max_distance
        ]
        left = fingerprints[candidates]
        right = fingerprints[candidates + step]
        pairs.append(
            np.stack([left, right])[
                :, np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ]
        )


def _split_cells(members: DataFrame, masks: list[int], n_bands: int) -> DataFrame:
    """Assign each fingerprint to one cell per band of its free bits. A cell's members agree on the ``fixed`` bits."""
    mask_map_args = []
    for mask in masks:
        free_bits = np.array(
            [1 << bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1],
            np.uint64,
        ).view(np.int64)
        child_masks = [
            F.lit(mask | int(np.bitwise_or.reduce(free_bits[band::n_bands])))
            for band in range(n_bands)
        ]
        mask_map_args += [
            F.lit(mask).cast("long"),
            F.array(*child_masks).cast("array<long>"),
        ]
    exploded = members.select(
        "fingerprint",
        F.explode(F.create_map(*mask_map_args)[F.col("fixed")]).alias("fixed"),
    )
    return exploded.withColumn("cell", F.col("fingerprint").bitwiseAND(F.col("fixed")))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield ASCII-lowercased word shingles, chunk by chunk. A text with 1 to ``size - 1`` words yields one shingle."""
    words, n_words = [], 0
    for chunk in split_on_whitespace(text, _SLICE_BYTES):
        chunk_words = chunk.lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        n_words += len(chunk_words)
        yield map(
            b" ".join, zip(*(words[shift:] for shift in range(size)), strict=False)
        )
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def _row_key(id_col: str, text_hash: Column) -> Column:
    """Build a composite key from the text hash and id to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", text_hash, F.col(id_col).cast("long"))

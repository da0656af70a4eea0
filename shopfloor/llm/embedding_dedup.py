"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated first. Each group is then hash-partitioned into shards of bounded size, and every
vector queries every shard in its group. Each search is audited against brute force, widening the beam until recall is
sufficient. Candidates are verified in double precision. Each shard pair emits match counts and a spanning forest
instead of all matching pairs, so the output stays linear even when thousands of vectors all match each other.
Cross-shard searches omit unmatched vectors, so a vector without near duplicates takes one stored row regardless of how
many shards it queries.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.arrays import slices, to_matrix
from shopfloor.llm.components import connected_components, union_sets
from shopfloor.llm.hnsw import Graph
from shopfloor.llm.top_k import is_finite
from shopfloor.llm.workers import map_partitions, iter_rows, get_task_count
from shopfloor.sources.folders import Scratch, materialize

# The graphs use single precision, so searches relax the threshold by this amount.
_COSINE_TOLERANCE = 1e-4
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 1 << 12

_SHARD_CONTENT_TYPE = (
    "struct<nodes binary, copies binary, vectors binary, links binary>"
)
_SHARD_SCHEMA = (
    f"group string, n_shards long, shard long, content {_SHARD_CONTENT_TYPE}"
)
_SEARCH_RESULT_SCHEMA = (
    "node long, entry long, n_links long, root long, audited_recall double, beam int"
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for indexing and searching shards.

    A recall audit checks ``audit_queries`` real queries against brute force. Since these may have few matches, it adds
    as many synthetic queries, each at exactly the cosine threshold from a node. Both sets must reach ``min_recall``.
    """

    shard_rows: int = 8192
    degree: int = 32
    first_beam: int = 16
    min_recall: float = 0.98
    audit_queries: int = 256


@dataclass(frozen=True)
class Shard:
    nodes: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    graph: Graph

    @classmethod
    def read(cls, content: pa.StructScalar, degree: int) -> "Shard":
        nodes, copies = (
            np.frombuffer(content[name].as_py(), np.int64)
            for name in ("nodes", "copies")
        )
        vectors = np.frombuffer(content["vectors"].as_py()).reshape(len(nodes), -1)
        links = np.frombuffer(content["links"].as_py(), np.int32).reshape(
            -1, len(nodes), degree
        )
        return cls(nodes, copies, vectors, Graph(_normalize_vectors(vectors), links))


def find_near_duplicates(
    df: DataFrame,
    min_cosine: float,
    group_col: str | None = None,
    search: SearchConfig = SearchConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's id, match count (``n_links``), smallest connected id (``component_id``) and ``kept`` flag.

    Two rows match if their cosine similarity is at least ``min_cosine`` and, when ``group_col`` is set, they are in the
    same group. There are no false positives; ``audited_recall`` and ``beam`` give the lowest recall and widest beam
    across the row's searches. A row has no matches if its id or group is null, or its vector is null, zero, or has a
    null or non-finite element. Vectors of different dimensions never match. Duplicate rows match each other and are all
    returned. ``kept`` is true if the row's id equals ``component_id`` or is null. Empty input returns no rows.
    """
    if not 0 < min_cosine <= 1 or search.degree < 4:
        raise ValueError("need 0 < min_cosine <= 1 and a degree of at least 4")
    input_df = df.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(group_col) if group_col else F.lit("")).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_valid_vector = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    is_valid_row = (
        F.col("id").isNotNull() & F.col("label").isNotNull() & is_valid_vector
    )
    keyed_df = input_df.withColumn(
        "key",
        F.when(
            is_valid_row, F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
        ),
    )

    with Scratch(df.sparkSession) as scratch:
        keyed_df = scratch.store("keyed", keyed_df)
        nodes_df = scratch.store(
            "nodes", _deduplicate_vectors(keyed_df.filter(F.col("key").isNotNull()))
        )
        shards_df = scratch.store("shards", _build_shards(nodes_df, search))
        results_df = scratch.store(
            "findings", _search_shards(shards_df, min_cosine, search)
        )
        roots_df = connected_components(
            results_df.filter("node != root").select("node", "root"), scratch
        )

        audits_df = results_df.groupBy("entry").agg(
            F.min("audited_recall").alias("audited_recall"), F.max("beam").alias("beam")
        )
        node_stats_df = (
            results_df.groupBy("node", "entry")
            .agg(F.sum("n_links").alias("n_links"))
            .join(audits_df, "entry")
        )
        clustered_df = (
            nodes_df.select("node", "key", "id", "copies")
            .join(node_stats_df, "node")
            .join(roots_df, "node", "left")
        )
        clustered_df = scratch.store(
            "linked", clustered_df.withColumn("root", F.coalesce("root", "node"))
        )
        component_ids_df = scratch.store(
            "leaders",
            clustered_df.groupBy("root").agg(F.min("id").alias("component_id")),
        )
        annotated_df = keyed_df.select("id", "key").join(
            clustered_df.drop("id").join(component_ids_df, "root"), "key", "left"
        )
        component_id = F.coalesce("component_id", "id")
        return materialize(
            annotated_df.select(
                F.col("id").alias(id_col),
                F.coalesce(F.col("n_links") + F.col("copies") - 1, F.lit(0)).alias(
                    "n_links"
                ),
                component_id.alias("component_id"),
                F.col("id").eqNullSafe(component_id).alias("kept"),
                "audited_recall",
                "beam",
            )
        )


def tune_beam_width(
    graph: Graph, queries: np.ndarray, min_cosine: float, search: SearchConfig
) -> tuple[int, float]:
    """Return the first beam width to pass the audit, and its recall. A width of the graph's size means a full scan."""
    rng = np.random.default_rng(0)
    sampled_queries = rng.permutation(queries)[: search.audit_queries]
    synthetic_queries = _sample_at_cosine(
        graph.vectors[rng.integers(len(graph.vectors), size=search.audit_queries)],
        min_cosine,
        rng,
    )
    audits = [
        (query_set, query_set @ graph.vectors.T >= min_cosine - _COSINE_TOLERANCE / 2)
        for query_set in (synthetic_queries, sampled_queries)
    ]
    beam_width = search.first_beam
    while beam_width < len(graph.vectors):
        recalls = [
            graph.within(query_set, min_cosine - _COSINE_TOLERANCE, beam_width)[
                ground_truth
            ].mean()
            for query_set, ground_truth in audits
            if ground_truth.any()
        ]
        if min(recalls, default=1.0) >= search.min_recall:
            return beam_width, min(recalls, default=1.0)
        beam_width *= 2
    return len(graph.vectors), 1.0


def _deduplicate_vectors(keyed_df: DataFrame) -> DataFrame:
    """Return one row per distinct vector in each group. ``node`` ids are stable only once the result is stored."""
    distinct_df = keyed_df.groupBy("key").agg(
        F.first(F.concat_ws(":", F.size("vector"), "label")).alias("group"),
        F.first("vector").alias("vector"),
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
    )
    return distinct_df.withColumn("node", F.monotonically_increasing_id())


def _build_shards(nodes_df: DataFrame, search: SearchConfig) -> DataFrame:
    def build_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard in iter_rows(batches):
            _, ids, copies, vector_lists = (
                shard["members"].values.sort(by="key").flatten()
            )
            vectors = to_matrix(vector_lists)
            # Scaling by a power of two preserves cosine similarity and prevents overflow when squaring.
            vectors = np.ldexp(
                vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
            )
            arrays = (
                ids.to_numpy(),
                copies.to_numpy(),
                vectors,
                Graph.build(_normalize_vectors(vectors), search.degree).links,
            )
            content = tuple(array.tobytes() for array in arrays)
            yield {
                name: [shard[name].as_py()] for name in ("group", "n_shards", "shard")
            } | {"content": [content]}

    shard_counts_df = materialize(
        nodes_df.groupBy("group").agg(
            F.ceil(F.count("*") / search.shard_rows).alias("n_shards")
        )
    )
    assigned_df = nodes_df.join(shard_counts_df, "group").withColumn(
        "shard", F.pmod(F.xxhash64("key"), "n_shards")
    )
    n_partitions = get_task_count(
        shard_counts_df.agg(F.sum("n_shards")).first()[0] or 0
    )
    members = F.collect_list(F.struct("key", "node", "copies", "vector")).alias(
        "members"
    )
    shards_df = (
        assigned_df.repartition(n_partitions, "group", "shard")
        .groupBy("group", "shard", "n_shards")
        .agg(members)
    )
    return map_partitions(shards_df, build_indexes, _SHARD_SCHEMA)


def _search_shards(
    shards_df: DataFrame, min_cosine: float, search: SearchConfig
) -> DataFrame:
    """Search each unordered pair of shards in a group once, including each shard paired with itself."""
    join_keys = ["group", "low", "high"]
    shard = F.col("shard")
    last_shard = F.col("n_shards") - 1
    n_partitions = get_task_count(shards_df.agg(F.sum(shard + 1)).first()[0] or 0)
    left_df = shards_df.select(
        "group", shard, F.explode(F.sequence(shard, last_shard)), "content"
    ).toDF(*join_keys, "first")
    right_df = shards_df.select(
        "group", F.explode(F.sequence(F.lit(0), shard)), shard, "content"
    ).toDF(*join_keys, "second")
    right_df = (
        right_df.filter("low < high")
        .repartition(n_partitions, *join_keys)
        .hint("merge")
    )
    shard_pairs_df = (
        left_df.repartition(n_partitions, *join_keys)
        .join(right_df, join_keys, "left")
        .select("first", "second")
    )
    return map_partitions(
        shard_pairs_df,
        partial(_search_tiles, min_cosine=min_cosine, search=search),
        _SEARCH_RESULT_SCHEMA,
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float, search: SearchConfig
) -> Iterator[dict]:
    """Search each shard pair. A shard's ``entry`` node identifies it and is always emitted to record its audit."""
    for shard_pair in iter_rows(batches):
        shards = [
            Shard.read(shard_pair[side], search.degree)
            for side in ("first", "second")
            if shard_pair[side].is_valid
        ]
        first, second = shards[0], shards[-1]
        candidates, beam_width, recall = _query_shard(first, second, min_cosine, search)
        if second is first:
            candidates |= candidates.T
        else:
            reverse_candidates, reverse_beam_width, reverse_recall = _query_shard(
                second, first, min_cosine, search
            )
            candidates |= reverse_candidates.T
            beam_width = max(beam_width, reverse_beam_width)
            recall = min(recall, reverse_recall)

        nodes, copies = (
            np.concatenate(arrays)
            for arrays in zip(*((x.nodes, x.copies) for x in shards), strict=True)
        )
        n_links = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for left, right in _verify_candidates(first, second, candidates, min_cosine):
            right = right + len(nodes) - len(second.nodes)
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            roots = union_sets(roots, left, right)
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, roots, nodes)
        entry_nodes = np.concatenate(
            [np.full_like(shard.nodes, shard.nodes[0]) for shard in shards]
        )
        audit = {
            "audited_recall": np.full(len(nodes), recall),
            "beam": np.full(len(nodes), beam_width, np.int32),
        }
        results = {
            "node": nodes,
            "entry": entry_nodes,
            "n_links": n_links,
            "root": min_nodes[roots],
        } | audit
        should_emit = (n_links > 0) | (nodes == entry_nodes) | (second is first)
        yield {name: values[should_emit] for name, values in results.items()}


def _query_shard(
    source: Shard, target: Shard, min_cosine: float, search: SearchConfig
) -> tuple[np.ndarray, int, float]:
    """Query ``target`` with the vectors in ``source`` and return the candidate mask, beam width and recall."""
    queries = source.graph.vectors
    graph = target.graph
    beam_width, recall = tune_beam_width(graph, queries, min_cosine, search)
    candidates = np.empty((len(queries), len(graph.vectors)), bool)
    for batch in slices(len(queries), _QUERY_BATCH_SIZE):
        if beam_width < len(graph.vectors):
            candidates[batch] = graph.within(
                queries[batch], min_cosine - _COSINE_TOLERANCE, beam_width
            )
        else:
            candidates[batch] = (
                queries[batch] @ graph.vectors.T >= min_cosine - _COSINE_TOLERANCE
            )
    return candidates, beam_width, recall


def _verify_candidates(
    first: Shard, second: Shard, candidates: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of unique candidate pairs that meet ``min_cosine`` in double precision."""
    first_sq_norms, second_sq_norms = (
        np.vecdot(shard.vectors, shard.vectors) for shard in (first, second)
    )
    for query_batch in slices(len(candidates), _QUERY_BATCH_SIZE):
        flat_idx = (
            np.flatnonzero(candidates[query_batch])
            + query_batch.start * candidates.shape[1]
        )
        pairs = np.stack(np.divmod(flat_idx, candidates.shape[1]))
        pairs = pairs[:, pairs[0] < pairs[1]] if second is first else pairs
        for pair_batch in slices(pairs.shape[1], _PAIR_BATCH_SIZE):
            left, right = pairs[:, pair_batch]
            dot_products = np.vecdot(first.vectors[left], second.vectors[right])
            is_match = (
                dot_products / np.sqrt(first_sq_norms[left] * second_sq_norms[right])
                >= min_cosine
            )
            yield left[is_match], right[is_match]


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
    ).astype(np.float32)


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = _normalize_vectors(
        noise - np.vecdot(noise, vectors)[:, None] * vectors
    )
    return _normalize_vectors(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal)

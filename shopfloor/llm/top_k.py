"""Exact top-k inner product search over quantised vectors, using a bit-sliced index.

Rows are indexed in blocks and queries are partitioned into groups. Each (block, group) pair forms a tile, which yields
at most ``k`` rows per query. Each block and group is shuffled once per tile it belongs to, so tiles are large. Memory
use per task stays low because a task holds one query group and streams the block in small batches.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.arrays import to_matrix
from shopfloor.llm.bit_slices import ROWS_PER_WORD, BitSlicedIndex
from shopfloor.llm.workers import MAX_TASKS, map_partitions, iter_rows

_ROW_BATCH_SIZE = 8192
_QUERY_BATCH_SIZE = 256
_INDEX_SCHEMA = (
    "block long, ids binary, n_bits int, slices binary, greatest_norm double"
)


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite values."""
    return F.coalesce(
        F.forall(vector, lambda component: F.abs(component) < math.inf), F.lit(False)
    )


def top_k(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float = 64.0,
    exclude_own: bool = True,
    block_rows: int = 131_072,
    block_queries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` highest-scoring matches per query as ``query_id``, ``rank``, the id and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and the score is the inner product of the quantised
    vectors. Ties are broken by ascending id. With ``exclude_own``, rows with the query's id are excluded. Shorter
    vectors are zero-padded. Rows and queries are skipped if their id or vector is null, or any component is null or
    non-finite. Duplicate corpus rows are separate candidates, while queries are deduplicated by id, keeping the
    lexicographically smallest vector. Either input may be empty. Raises an error if scores could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    distinct_queries = (
        _quantise_vectors(queries, scale, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    n_groups = queries.count() // block_queries + 1
    n_blocks = max(
        corpus.count() // block_rows + 1,
        corpus.sparkSession.sparkContext.defaultParallelism // n_groups,
    )

    index = build_index(_quantise_vectors(corpus, scale, id_col, vector_col), n_blocks)
    groups = distinct_queries.groupBy(
        F.pmod(F.xxhash64("id"), F.lit(n_groups)).alias("group")
    )
    groups = groups.agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    index = index.withColumn("group", _explode_range(n_groups))
    groups = groups.withColumn("block", _explode_range(n_blocks))
    tiles = _repartition_by_tile(index, n_blocks, n_groups).join(
        _repartition_by_tile(groups, n_blocks, n_groups).hint("merge"), "tile"
    )
    candidates = map_partitions(
        tiles,
        partial(_search, k=k, exclude_own=exclude_own),
        "query_id long, id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = candidates.withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def build_index(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Build a bit-sliced index of integer vectors in evenly sized blocks, with one output row per chunk of a block."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for chunk in (
                batch.slice(start, _ROW_BATCH_SIZE)
                for start in range(0, len(batch), _ROW_BATCH_SIZE)
            ):
                index = BitSlicedIndex.of(
                    chunk["id"].to_numpy(), to_matrix(chunk["vector"])
                )
                yield {
                    "block": chunk["block"][:1],
                    "ids": [index.ids.tobytes()],
                    "n_bits": [index.slices.shape[1]],
                    "slices": [index.slices.tobytes()],
                    "greatest_norm": [index.greatest_norm],
                }

    partitioned_vectors = vectors.repartition(n_blocks).withColumn(
        "block", F.spark_partition_id().cast("long")
    )
    return map_partitions(partitioned_vectors, index_partition, _INDEX_SCHEMA)


def _quantise_vectors(
    df: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("id", "vector")
    valid_vectors = vectors.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
    return valid_vectors.withColumn(
        "vector", F.transform("vector", lambda component: F.floor(component * scale))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _repartition_by_tile(df: DataFrame, n_blocks: int, n_groups: int) -> DataFrame:
    """Partition tiles round-robin. They are compute-heavy for their size, and hash partitioning would cause skew."""
    with_tile_id = df.withColumn(
        "tile", (F.col("block") * n_groups + F.col("group")).cast("int")
    )
    return with_tile_id.drop("block", "group").repartitionById(
        min(n_blocks * n_groups, MAX_TASKS), "tile"
    )


def _search(
    batches: Iterator[pa.RecordBatch], k: int, exclude_own: bool
) -> Iterator[dict]:
    for tile in iter_rows(batches):
        ids = np.frombuffer(tile["ids"].as_py(), np.int64)
        shape = (-1, tile["n_bits"].as_py(), math.ceil(len(ids) / ROWS_PER_WORD))
        slices = np.frombuffer(tile["slices"].as_py(), np.uint64).reshape(shape)
        index = BitSlicedIndex(ids, slices, tile["greatest_norm"].as_py())
        for start in range(0, len(tile["queries"]), _QUERY_BATCH_SIZE):
            query_ids, vectors = (
                tile["queries"].values.slice(start, _QUERY_BATCH_SIZE).flatten()
            )
            query_indices, match_ids, scores = index.top(
                to_matrix(vectors), query_ids.to_numpy() if exclude_own else None, k
            )
            yield {
                "query_id": query_ids.take(query_indices),
                "id": match_ids,
                "score": scores,
            }

"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.workers import map_batches
from shopfloor.sources.folders import Scratch

EDGE_SCHEMA = "node long, root long"


def build_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Reduce edges to a star forest, with one edge from each non-root ``node`` to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = union_sets(
        np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
    )
    is_leaf = roots != np.arange(len(nodes))
    return {"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]}


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the disjoint sets in ``roots`` along the edges and return the smallest member of each element's set."""
    roots = roots.copy()
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has the same two columns, with the larger endpoint in ``node``. No step collects a component or a
    root's neighbours in one task: batches are contracted independently, and roots are only aggregated or looked up.
    """
    while True:
        partitioned_df = (
            edges_df.distinct().repartition("node").sortWithinPartitions("node")
        )
        edges_df = scratch.store(
            "stars", map_batches(partitioned_df, _contract_edges, EDGE_SCHEMA)
        )
        min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("root"))
        if _is_star_forest(edges_df):
            return min_roots_df
        next_roots_df = scratch.store("onward", min_roots_df.toDF("root", "next"))
        edges_df = edges_df.join(next_roots_df, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )


def _contract_edges(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    return build_star_edges(batch["node"].to_numpy(), batch["root"].to_numpy())


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node points to exactly one root and every root points only to itself."""
    pointers_df = edges_df.union(edges_df.select("root", "root"))
    return (
        pointers_df.groupBy("node")
        .agg((F.min("root") != F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )

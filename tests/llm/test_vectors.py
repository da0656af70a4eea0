"""Test top-k search and embedding near-duplicate detection against brute-force references."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import embedding_dedup, jobs
from shopfloor.llm.bit_slices import BitSlicedIndex
from shopfloor.llm.embedding_dedup import SearchConfig, find_near_duplicates
from shopfloor.llm.hnsw import NO_NODE, Graph
from shopfloor.llm.top_k import top_k
from tests.llm.texts import run_reference_sql, find_connected_components
from tests.rows import collect_sorted, get_executed_plan
from tests.sql_twins import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class TestTopK:
    @pytest.mark.parametrize(
        "rows, span, k",
        [(1, 3, 2), (64, 1, 5), (333, 0, 70), (333, 40, 20), (90, 10**8, 3)],
    )
    def test_bit_sliced_index_returns_exact_top_k(self, rows, span, k):
        rng = np.random.default_rng(rows)
        ids = rng.permutation(rows) - 5
        vectors = rng.integers(-span, span + 1, (rows, 9))
        query_indices, result_ids, scores = BitSlicedIndex.of(ids, vectors).top(
            vectors[:30], ids[:30], k
        )
        for i, dot_products in enumerate(vectors[:30] @ vectors.T):
            ranked = sorted(
                (-score, vec_id)
                for score, vec_id in zip(dot_products, ids, strict=True)
                if vec_id != ids[i]
            )
            assert (
                sorted(
                    zip(
                        -scores[query_indices == i],
                        result_ids[query_indices == i],
                        strict=True,
                    )
                )
                == ranked[:k]
            )

    def test_raises_when_scores_overflow_64_bits(self):
        large_vectors = np.array([[2**40]])
        with pytest.raises(OverflowError):
            BitSlicedIndex.of(np.array([1]), large_vectors).top(large_vectors, None, 1)

    def test_breaks_ties_by_smallest_id_across_blocks(self, cluttered, as_if_large):
        vectors = np.random.default_rng(1).integers(-2, 3, (300, 4)) / 50
        vectors_df = cluttered(
            [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
            VECTORS_SCHEMA,
        )
        result_df = top_k(
            vectors_df,
            vectors_df.filter("vec_id % 10 = 0"),
            7,
            block_rows=70,
            block_queries=12,
        )
        quantized, expected = np.floor(64 * vectors), []
        for query_id in range(0, 300, 10):
            top_matches = sorted(
                (-quantized[query_id] @ quantized[vec_id], vec_id)
                for vec_id in range(300)
                if vec_id != query_id
            )[:7]
            expected += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(top_matches, start=1)
            ]
        assert collect_sorted(result_df) == expected

    def test_multi_part_block_forms_one_tile_without_extra_shuffle(self, spark):
        embedding_col = F.array(F.col("id") * 7 % 20_011, F.lit(1)).alias("embedding")
        vectors_df = spark.range(20_000, numPartitions=2).select(
            F.col("id").alias("vec_id"), embedding_col
        )
        query_ids = range(spark.sparkContext.defaultParallelism)
        result_df = top_k(
            vectors_df,
            vectors_df.filter(F.col("vec_id").isin(*query_ids)),
            2,
            scale=1,
            block_queries=1,
        )
        assert "hashpartitioning(tile" not in get_executed_plan(result_df)
        largest_norm_ids = sorted(
            range(20_000), key=lambda vec_id: -(vec_id * 7 % 20_011)
        )[:2]
        expected = [
            (query_id, *match)
            for query_id in query_ids
            for match in enumerate(largest_norm_ids if query_id else [1, 2], start=1)
        ]
        assert collect_sorted(result_df, "query_id", "rank", "vec_id") == expected

    def test_job_matches_reference_sql(self, spark, sample_dir):
        expected = run_reference_sql(jobs.nearest_vectors, "embeddings", sample_dir)
        assert_same_rows(jobs.nearest_vectors(spark, sample_dir), expected)

    def test_handles_edge_case_rows(self, cluttered):
        valid_rows = [
            (1, [1.0, 2.0]),
            (1, [1.0, 2.0]),
            (2, [3.0]),
            (2, [3.0]),
            (3, []),
            (4, [-1.0, -0.5, 9.0]),
        ]
        vectors_df = cluttered(
            [
                (*row, None)
                for row in [
                    *valid_rows,
                    (None, [5.0, 5.0]),
                    *enumerate(INVALID_EMBEDDINGS, 10),
                ]
            ],
            VECTORS_SCHEMA,
        )
        result_df = top_k(
            vectors_df, vectors_df.filter("vec_id NOT BETWEEN 2 AND 4"), 9, scale=1
        )
        assert collect_sorted(result_df) == [
            (1, 1, 2, 3),
            (1, 2, 2, 3),
            (1, 3, 3, 0),
            (1, 4, 4, -3),
        ]
        assert (
            top_k(vectors_df.limit(0), vectors_df, 1).collect()
            == top_k(vectors_df, vectors_df.limit(0), 1).collect()
            == []
        )


class TestNearDuplicates:
    def test_beam_width_increases_until_min_recall_is_met(self):
        vectors = l2_normalize(np.random.default_rng(1).normal(size=(1500, 48))).astype(
            np.float32
        )
        graph = Graph.build(vectors, degree=16)
        config = SearchConfig(first_beam=1, audit_queries=100)
        beam_width, recall = embedding_dedup.tune_beam_width(
            graph, vectors, 0.9, config
        )
        assert (
            1 < beam_width < 500
            and recall >= config.min_recall
            and len(graph.links) > 2
        )
        disconnected_graph = Graph(vectors, np.full_like(graph.links, NO_NODE))
        assert embedding_dedup.tune_beam_width(
            disconnected_graph, vectors, 0.9, config
        ) == (1500, 1.0)

    def test_cross_shard_search_has_high_recall_and_no_false_positives(
        self, cluttered, as_if_large
    ):
        rng = np.random.default_rng(2)
        centres = rng.normal(size=(500, 32))[
            np.append(rng.integers(500, size=1000), np.zeros(500, int))
        ]
        vectors = centres + rng.normal(size=centres.shape) * rng.choice(
            [0, 0.1, 0.3], (1500, 1)
        )
        labels = rng.choice([0, 0, 0, 1], 1500)
        vectors_df = cluttered(
            zip(range(1500), vectors.tolist(), labels.tolist(), strict=True),
            VECTORS_SCHEMA,
        )
        result_df = find_near_duplicates(
            vectors_df, 0.93, "label", SearchConfig(shard_rows=300, degree=16)
        )
        _, n_links, components, is_kept, recalls, _ = map(
            np.array, zip(*collect_sorted(result_df), strict=True)
        )

        expected_adjacency = (
            l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93
        ) & (labels == labels[:, None])
        np.fill_diagonal(expected_adjacency, False)
        assert (
            n_links <= expected_adjacency.sum(axis=1)
        ).all() and n_links.sum() >= 0.99 * expected_adjacency.sum()
        expected_components = np.array(
            list(
                find_connected_components(
                    range(1500), np.argwhere(np.triu(expected_adjacency)).tolist()
                ).values()
            )
        )
        assert (expected_components[components] == expected_components).all() and (
            components == expected_components
        ).mean() >= 0.99
        assert (
            is_kept == (components == np.arange(1500))
        ).all() and recalls.min() >= 0.98

    def test_handles_edge_case_rows_and_similarity_at_threshold(self, cluttered):
        connected_rows = [
            (1, [3.0, 4.0], 0),
            (1, [3.0, 4.0], 0),
            (2, [2.0**600, 0.0], 0),
            (3, [0.0, 1e-300], 0),
        ]
        isolated_rows = [
            (4, [3.0, 4.0], 1),
            (5, [3.0, 4.0], None),
            (6, [3.0, 4.0], None),
            (7, [3.0, 4.0, 0.0], 0),
        ]
        isolated_rows += [
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(
                [[0.0, 0.0], [0.0, 0.0], [], *INVALID_EMBEDDINGS], 10
            )
        ]
        result_df = find_near_duplicates(
            cluttered(
                [*connected_rows, *isolated_rows, (None, [3.0, 4.0], 0)], VECTORS_SCHEMA
            ),
            0.6,
            "label",
        )
        expected = [
            (None, 0, None, True),
            (1, 3, 1, True),
            (1, 3, 1, True),
            (2, 2, 1, False),
            (3, 2, 1, False),
        ]
        expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows]
        assert (
            collect_sorted(result_df, "vec_id", "n_links", "component_id", "kept")
            == expected
        )
        assert find_near_duplicates(cluttered([], VECTORS_SCHEMA), 0.9).collect() == []

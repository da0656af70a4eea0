"""Exact token counts for texts of any length, using overlap resynchronisation.

Long texts are split into overlapping chunks, which are tokenized with offsets in separate tasks. Tokens near a chunk
edge may be wrong, so adjacent chunks are spliced within their overlap, at a boundary that both report and that is far
enough from either edge to be unaffected. Correctness follows by induction: the left chunk is correct from its own
splice point onward, so the boundary is also a boundary of the full text. Because tokenization restarts there, the
right chunk is correct from that point onward too.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.llm.vocabularies import load_tokenizer
from shopfloor.llm.workers import map_batches, map_partitions, iter_rows, text_bytes
from shopfloor.sources.folders import materialize

OVERLAP_GROWTH_FACTOR = 8

_TEXT_KEY_COLUMNS = ["id", "text_hash", "n_bytes"]
_CHUNK_SCHEMA = "id long, text_hash long, n_bytes long, start long"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, ``n_tokens`` and ``n_chunks`` (the number of chunks used for the count).

    Counts match the tokenizer library's result for the full text, without added special tokens. If adjacent chunks
    fail to align, the text is retried with larger overlaps until they do; a text with no boundaries ends up as a
    single chunk. Null and empty texts have zero tokens. Duplicate rows and rows with a null id are counted and
    preserved.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    texts = texts.withColumn("n_bytes", F.length("text").cast("long"))
    results = [
        _count_unchunked_tokens(
            texts.filter(F.col("n_bytes") <= chunk_chars), tokenizer_path
        )
    ]

    pending_texts = long_texts = texts.filter(
        F.col("n_bytes") > chunk_chars
    ).withColumn("text_hash", F.xxhash64("text"))
    while True:
        counts = materialize(
            _merge_chunk_counts(
                _encode_chunks(
                    pending_texts, tokenizer_path, chunk_chars, overlap_chars
                )
            )
        )
        aligned_counts = counts.filter("aligned").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        results.append(aligned_counts.select(results[0].columns))
        unaligned_keys = counts.filter(~F.col("aligned")).select("text_hash", "n_bytes")
        if unaligned_keys.isEmpty():
            return reduce(DataFrame.unionByName, results).withColumnRenamed(
                "id", id_col
            )
        pending_texts = long_texts.join(
            unaligned_keys, unaligned_keys.columns, "left_semi"
        )
        overlap_chars *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _count_unchunked_tokens(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        _, offsets = load_tokenizer(tokenizer_path).encode(batch["text"])
        return {
            "id": batch["id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": np.diff(offsets),
        }

    counts = map_batches(
        texts, count_batch_tokens, "id long, n_bytes long, n_tokens long"
    )
    return counts.withColumn("n_chunks", F.lit(1).cast("long"))


def _encode_chunks(
    texts: DataFrame, tokenizer_path: str, stride: int, overlap: int
) -> DataFrame:
    """Count each chunk's tokens and map each splice point in its overlaps to the number of tokens it would discard."""
    chunks = map_partitions(
        texts,
        partial(_cut, stride=stride, overlap=overlap),
        f"{_CHUNK_SCHEMA}, text string",
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        tokenizer = load_tokenizer(tokenizer_path)
        encoded = {"n_tokens": [], "head": [], "tail": []}
        for start, text in zip(
            batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            n_tokens, offsets, tokens_before = tokenizer.boundaries(text)
            encoded["n_tokens"].append(n_tokens)
            for side, overlap_start, n_discarded in (
                ("head", 0, tokens_before),
                ("tail", stride, n_tokens - tokens_before),
            ):
                is_safe = (offsets > overlap_start + tokenizer.reach) & (
                    offsets < overlap_start + overlap - tokenizer.reach
                )
                is_safe &= (np.diff(offsets, prepend=-1) > 0) & (
                    np.diff(offsets, append=len(text)) > 0
                )
                encoded[side].append(
                    list(
                        zip(
                            (start + offsets[is_safe]).tolist(),
                            n_discarded[is_safe].tolist(),
                            strict=True,
                        )
                    )
                )
        return {name: batch[name] for name in (*_TEXT_KEY_COLUMNS, "start")} | encoded

    schema = (
        f"{_CHUNK_SCHEMA}, n_tokens long, head map<long, long>, tail map<long, long>"
    )
    return map_batches(
        chunks.repartition(*_TEXT_KEY_COLUMNS, "start"), encode_batch, schema
    )


def _cut(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[dict]:
    for row in iter_rows(batches):
        text = row["text"].as_py().decode(errors="replace")
        starts = range(0, max(len(text) - overlap, 1), stride)
        chunks = {
            "start": starts,
            "text": [text[start : start + stride + overlap] for start in starts],
        }
        yield {
            name: pa.repeat(row[name], len(starts)) for name in _TEXT_KEY_COLUMNS
        } | chunks


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk counts by id and text, including the number of input rows and whether all chunks aligned."""
    first_value_aggs = (
        F.first(name).alias(name) for name in ("n_tokens", "head", "tail")
    )
    distinct_chunks = chunks.groupBy(*_TEXT_KEY_COLUMNS, "start").agg(
        F.count("*").alias("copies"), *first_value_aggs
    )
    chunk_pairs = distinct_chunks.withColumn(
        "next_head",
        F.lead("head").over(Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")),
    )
    splice_offset = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    n_discarded = F.try_element_at("tail", splice_offset) + F.try_element_at(
        "next_head", splice_offset
    )
    return chunk_pairs.groupBy(*_TEXT_KEY_COLUMNS).agg(
        F.sum(F.col("n_tokens") - F.coalesce(n_discarded, F.lit(0))).alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.max("copies").alias("copies"),
        F.every(F.col("next_head").isNull() | splice_offset.isNotNull()).alias(
            "aligned"
        ),
    )

"""Exact substring deduplication: remove every passage that occurs more than once in a corpus (Lee et al., 2022).

Sorting all suffixes would shuffle many times the corpus size in every round, so two lossless filters run first:
identical texts are deduplicated, and ``winnowing`` prunes windows that cannot repeat. ``prefix_doubling`` then finds
the exact repeats among the remaining candidates.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.arrays import merge_spans, lengths_to_offsets, to_lists
from shopfloor.llm.prefix_doubling import MAX_BLOCK_BYTES, REGION_SCHEMA, repeated_spans
from shopfloor.llm.winnowing import (
    SPANS_SCHEMA,
    WORD_BYTES,
    find_duplicate_spans,
    compute_anchor_spans,
)
from shopfloor.llm.workers import (
    add_columns,
    build_arrow_udf_column,
    map_batches,
    unique_column_name,
    text_bytes,
)
from shopfloor.sources.folders import Scratch, materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SPANS_TYPE = "array<struct<start long, end long>>"


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add ``repeated_spans``, the maximal runs of repeated bytes, and ``kept_bytes``, the text with them removed.

    A UTF-8 byte is repeated if it lies in a substring of ``min_bytes`` bytes that also occurs at any other position
    in the input, in the same text or another, overlapping or not. Every occurrence is marked, so no tie-breaking is
    needed and duplicate rows lose their entire text. Null texts are treated as empty, and texts shorter than
    ``min_bytes`` are kept in full. Long texts are split across blocks. Ids are ignored, and empty input returns no
    rows.
    """
    spans_col = unique_column_name(docs, "spans")
    marked_docs = _with_spans(docs, spans_col, min_bytes, block_bytes, text_col)

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> dict:
        return {
            "kept_bytes": [
                b"".join(segments)
                for segments in _iter_retained_segments(texts, span_lists)
            ]
        }

    result = add_columns(
        marked_docs,
        remove_spans,
        [text_bytes(text_col), F.col(spans_col)],
        "kept_bytes binary",
    )
    return result.withColumn("repeated_spans", F.col(spans_col)).drop(spans_col)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    block_bytes: int = 1 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each text, leaving all other columns unchanged.

    A character partially covered by a span is removed entirely. A document is dropped if only whitespace remains
    after removal. Documents with no spans are returned unchanged, even if their text is null or empty.
    """
    spans_col = unique_column_name(docs, "spans")
    remainder_col = unique_column_name(docs, "rest")
    marked_docs = _with_spans(docs, spans_col, min_bytes, block_bytes, text_col)

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> dict:
        cleaned_texts = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_retained_segments(texts, span_lists)
        ]
        return {"text": [text if text.strip() else None for text in cleaned_texts]}

    has_no_spans = F.size(spans_col) == 0
    input_text = F.when(has_no_spans, F.lit(b"")).otherwise(text_bytes(text_col))
    remainder = build_arrow_udf_column(
        docs.sparkSession,
        remove_spans,
        [input_text, F.col(spans_col)],
        "text string",
        pinned=True,
    )
    marked_docs = marked_docs.withColumn(remainder_col, remainder["text"])
    retained_docs = marked_docs.filter(has_no_spans | F.col(remainder_col).isNotNull())
    return retained_docs.withColumn(text_col, F.coalesce(remainder_col, text_col)).drop(
        spans_col, remainder_col
    )


def find_repeats(texts: DataFrame, min_bytes: int, block_bytes: int) -> DataFrame:
    """Return a materialized table of ``digest`` and ``spans`` for each binary ``text`` that has repeated spans."""
    if (
        min_bytes < 2 * WORD_BYTES
        or not min_bytes <= block_bytes <= MAX_BLOCK_BYTES // 2
    ):
        raise ValueError(
            f"need {2 * WORD_BYTES} <= min_bytes <= block_bytes <= {MAX_BLOCK_BYTES // 2}"
        )
    spark = texts.sparkSession
    texts = texts.filter(F.length("text") >= min_bytes)
    with Scratch(spark) as scratch, _enable_shuffle_cleanup(spark):
        sketches = scratch.store("sketches", _sketch_distinct_texts(texts, min_bytes))
        distinct_texts = scratch.store("distinct", sketches.drop("stretches"))
        candidates = scratch.store(
            "suspects",
            find_duplicate_spans(sketches, scratch).join(distinct_texts, "text_id"),
        )
        scratch.drop("sketches")

        candidate_texts = (
            texts.dropDuplicates(["digest"])
            .join(candidates, "digest")
            .select("text_id", "text", "stretches")
        )
        extract_regions = partial(
            _extract_regions, min_bytes=min_bytes, stride=block_bytes // 4
        )
        regions = scratch.store(
            "regions", map_batches(candidate_texts, extract_regions, REGION_SCHEMA)
        )

        substring_spans = repeated_spans(regions, min_bytes, block_bytes, scratch).join(
            distinct_texts, "text_id"
        )
        full_text_spans = distinct_texts.filter(F.col("copies") > 1).select(
            "digest", F.lit(0), "n_bytes"
        )
        spans_by_digest = (
            substring_spans.select("digest", "start", "end")
            .union(full_text_spans)
            .groupBy("digest")
        )
        sorted_spans = spans_by_digest.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        )
        return materialize(
            map_batches(
                sorted_spans, _merge_batch_spans, f"digest binary, spans {_SPANS_TYPE}"
            )
        )


def _with_spans(
    docs: DataFrame, spans_col: str, min_bytes: int, block_bytes: int, text_col: str
) -> DataFrame:
    text = text_bytes(text_col)
    join_key = unique_column_name(docs, "digest")
    repeats = find_repeats(
        docs.select(_digest(text).alias("digest"), text.alias("text")),
        min_bytes,
        block_bytes,
    )
    joined = docs.withColumn(join_key, _digest(text)).join(
        repeats.toDF(join_key, spans_col).hint("shuffle_hash"), join_key, "left"
    )
    return joined.drop(join_key).withColumn(
        spans_col, F.coalesce(spans_col, F.array().cast(_SPANS_TYPE))
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _sketch_distinct_texts(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return each distinct text's anchor spans and row count. ``text_id`` is stable only once the table is stored."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        spans_per_text = [
            compute_anchor_spans(text, min_bytes) for text in batch["text"].to_pylist()
        ]
        anchors, starts, ends, repeat_flags = np.concatenate(spans_per_text, axis=1)
        fields = {
            "anchor": anchors,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
        span_structs = pa.record_batch(
            fields | {"recurs": repeat_flags > 0}
        ).to_struct_array()
        span_lists = to_lists(
            span_structs,
            lengths_to_offsets([spans.shape[1] for spans in spans_per_text]),
        )
        return {
            "digest": batch["digest"],
            "n_bytes": batch["n_bytes"],
            "stretches": span_lists,
        }

    texts_with_size = texts.withColumn("n_bytes", F.length("text"))
    sketches = map_batches(
        texts_with_size,
        sketch_batch,
        f"digest binary, n_bytes int, stretches {SPANS_SCHEMA}",
    )
    distinct_sketches = sketches.groupBy("digest", "n_bytes").agg(
        F.count("*").alias("copies"), F.first("stretches").alias("stretches")
    )
    return distinct_sketches.withColumn("text_id", F.monotonically_increasing_id())


def _extract_regions(batch: pa.RecordBatch, min_bytes: int, stride: int) -> dict:
    """Merge each text's candidate spans and extract their bytes.

    Long regions are split into overlapping chunks so that every window lies entirely within one chunk.
    """
    regions = {"text_id": [], "start": [], "affinity": [], "content": []}
    for text_id, text, spans in zip(*batch.columns, strict=True):
        starts, ends, anchors = (
            field.to_numpy() for field in spans.values.sort(by="start").flatten()
        )
        first_indices, merged_ends = merge_spans(starts, ends)
        content = text.as_py()
        for region_start, region_end, affinity in zip(
            starts[first_indices],
            merged_ends,
            np.minimum.reduceat(anchors, first_indices),
            strict=True,
        ):
            for start in range(region_start, region_end - min_bytes + 1, stride):
                regions["text_id"].append(text_id.as_py())
                regions["start"].append(start)
                regions["affinity"].append(affinity)
                regions["content"].append(
                    content[start : min(start + stride + min_bytes - 1, region_end)]
                )
    return regions


def _merge_batch_spans(batch: pa.RecordBatch) -> dict:
    merged = []
    for spans in batch["spans"]:
        starts, ends = (field.to_numpy() for field in spans.values.flatten())
        first_indices, ends = merge_spans(starts, ends)
        merged.append(
            list(zip(starts[first_indices].tolist(), ends.tolist(), strict=True))
        )
    return {"digest": batch["digest"], "spans": merged}


def _iter_retained_segments(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
        starts, ends = [0, *(span["end"] for span in spans)], [
            *(span["start"] for span in spans),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(starts, ends, strict=True)]


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its table is stored, without waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)

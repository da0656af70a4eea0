"""Find the spans of a corpus that may contain a duplicate substring of a given length, with no false negatives.

Every window of that length has an anchor: its half-length substring with the smallest hash (Schleimer et al., 2003).
Identical windows have identical anchors, so a window whose anchor occurs only once in the corpus cannot be a duplicate.
Adjacent windows usually share an anchor, so there are few anchors to count. Hash collisions can only add false
positives.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.arrays import hash_pairs, run_offsets
from shopfloor.sources.folders import Scratch

WORD_BYTES = 8
SPANS_SCHEMA = "array<struct<anchor long, start int, end int, recurs boolean>>"

_POSITION_BITS = 20
_WINDOWS_PER_SLICE = 1 << 14


def sliding_uint64_words(text: bytes) -> np.ndarray:
    """Return a view of the text with one uint64 for each 8-byte sliding window."""
    return np.ndarray(max(len(text) - WORD_BYTES + 1, 0), np.uint64, text, strides=(1,))


def doubling_offsets(length: int, target_length: int) -> list[int]:
    """Return the pairing offsets for prefix doubling up to ``target_length``. The last pair may overlap."""
    offsets = []
    while length < target_length:
        offsets.append(min(length, target_length - length))
        length += offsets[-1]
    return offsets


def compute_anchor_spans(text: bytes, window: int) -> np.ndarray:
    """Return an array with one column per run of windows that share an anchor.

    The rows are the anchor hash, the start and end byte offsets, and whether the anchor repeats within the run.
    """
    spans = [np.empty((4, 0), np.int64)]
    for slice_start in range(0, len(text) - window + 1, _WINDOWS_PER_SLICE):
        hashes = sliding_uint64_words(
            text[slice_start : slice_start + _WINDOWS_PER_SLICE + window - 1]
        ).copy()
        for offset in doubling_offsets(WORD_BYTES, window // 2):
            hashes = hash_pairs(hashes[:-offset], hashes[offset:])
        minimizers = (hashes >> _POSITION_BITS << _POSITION_BITS).view(
            np.int64
        ) | np.arange(len(hashes))
        for offset in doubling_offsets(1, window - window // 2 + 1):
            minimizers = np.minimum(minimizers[:-offset], minimizers[offset:])

        window_offsets = run_offsets(minimizers)
        anchors = hashes[
            minimizers[window_offsets[:-1]] & (1 << _POSITION_BITS) - 1
        ].view(np.int64)
        runs = run_offsets(anchors)
        bounds = slice_start + window_offsets[runs]
        spans.append(
            np.array(
                [
                    anchors[runs[:-1]],
                    bounds[:-1],
                    bounds[1:] + window - 1,
                    runs[1:] - runs[:-1] > 1,
                ]
            )
        )
    return np.concatenate(spans, axis=1)


def find_duplicate_spans(sketches: DataFrame, scratch: Scratch) -> DataFrame:
    """For each ``text_id``, return the spans (``stretches``) whose anchor occurs more than once across all sketches."""
    spans = sketches.select("text_id", F.inline("stretches"))
    anchor_counts = spans.groupBy("anchor").agg(
        F.sum(F.col("recurs").cast("int") + 1).alias("occurrences")
    )
    duplicate_anchors = scratch.store(
        "anchors", anchor_counts.filter(F.col("occurrences") > 1).select("anchor")
    )
    candidate_spans = spans.join(
        duplicate_anchors.hint("shuffle_hash"), "anchor", "left_semi"
    )
    return candidate_spans.groupBy("text_id").agg(
        F.collect_list(F.struct("start", "end", "anchor")).alias("stretches")
    )

"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

Lines are represented by structural features rather than vocabulary, so one model works for all languages. The CRF also
uses the features of the previous and next lines. A document's score is the length-weighted mean of its lines' marginal
probabilities of being good. Scoring takes a single pass with no shuffle.
"""

import operator
import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.llm.arrays import lengths_to_offsets, offsets_to_row_indices, to_lists
from shopfloor.llm.crf import ChainCrf
from shopfloor.llm.training import (
    SampleLimit,
    sample_labelled_texts,
    load_model_fields,
    save_model_fields,
)
from shopfloor.llm.workers import add_columns, build_arrow_udf_column, text_bytes
from shopfloor.sources.folders import Folder

DOCUMENTS_PER_CHAIN = 2

_SENTENCE_PUNCTUATION = ".,;:'\"()-"
_EMPHATIC_PUNCTUATION = "!?"
_SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(_SENTENCE_PUNCTUATION + _EMPHATIC_PUNCTUATION))
)
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    _EMPHATIC_PUNCTUATION,
    _SYMBOLS,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            idx
            for idx, char_class in enumerate(_CHAR_CLASSES)
            if chr(byte) in char_class
        ),
        255,
    )
    for byte in range(256)
)
_UNCLASSIFIED_BYTES = bytes(byte for byte in range(256) if _BYTE_TO_CLASS[byte] == 255)


@dataclass(frozen=True)
class Lines:
    """Line features for a batch of texts. ``shapes``, ``lengths`` and ``offsets`` cover only non-blank lines."""

    shapes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray
    is_blank: np.ndarray
    all_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Lines":
        counts = np.fromiter(
            (row for text in texts for row in _count_line_features(text)),
            (np.int64, 6 + len(_CHAR_CLASSES)),
        )
        all_offsets = lengths_to_offsets([text.count(b"\n") + 1 for text in texts])
        is_blank = counts[:, 1] == 0
        (
            length,
            n_words,
            n_distinct,
            n_adjacent_repeats,
            line_freq,
            ends_sentence,
            *class_counts,
        ) = counts[~is_blank].T
        ratios = np.column_stack(
            [
                1 - n_distinct / n_words,
                n_adjacent_repeats / n_words,
                *(count / length for count in class_counts),
            ]
        )
        # Down-weight ratios from lines with few words, as they are less reliable.
        weighted_ratios = np.sqrt(ratios) * (n_words / (n_words + 8))[:, None]
        features = np.column_stack(
            [
                *np.log([length, length / n_words, line_freq]),
                ends_sentence,
                ratios,
                weighted_ratios,
            ]
        )
        return cls(
            features,
            length,
            lengths_to_offsets(~is_blank)[all_offsets],
            is_blank,
            all_offsets,
        )


@dataclass(frozen=True)
class QualityModel:
    """A CRF over line features standardised by ``centre`` and ``spread``. If ``field`` is None, every line is good."""

    field: ChainCrf | None
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    @classmethod
    def load(cls, folder: Folder) -> "QualityModel":
        state = load_model_fields(folder)
        crf = state["field"] and ChainCrf(
            **{name: np.array(values) for name, values in state["field"].items()}
        )
        return cls(crf, np.array(state["centre"]), np.array(state["spread"]))

    def save(self, folder: Folder) -> None:
        save_model_fields(self, folder)

    def judge(self, texts: pa.Array) -> dict:
        """Compute ``quality_score`` and ``line_quality`` for a batch of UTF-8 texts."""
        lines = Lines.of(texts.to_pylist())
        good_probs = np.ones(len(lines.lengths))
        if self.field:
            features = _add_context_features(
                (lines.shapes - self.centre) / self.spread, lines.offsets
            )
            good_probs = self.field.marginals(features, lines.offsets).clip(0, 1)
        doc_idx = offsets_to_row_indices(lines.offsets)
        good_bytes, total_bytes = (
            np.bincount(doc_idx, weight * lines.lengths, len(texts))
            for weight in (good_probs, 1)
        )
        line_scores = np.zeros(len(lines.is_blank))
        line_scores[~lines.is_blank] = good_probs
        return {
            "quality_score": good_bytes / np.maximum(total_bytes, 1),
            "line_quality": to_lists(
                pa.array(line_scores, mask=lines.is_blank), lines.all_offsets
            ),
        }


def train(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    limit: SampleLimit = SampleLimit(rows=8_000),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the CRF on a sample, capped by ``limit``, of documents labelled 1 (good) or 0 (bad) in ``labels_df``.

    Lines inherit their document's label. A single-document chain has no label changes, so documents are chained in
    pairs to let the CRF learn transitions between labels. Null labels are ignored. If there are no bad examples, the
    model labels every line good.
    """
    texts, doc_labels = sample_labelled_texts(
        docs_df, labels_df, [label_col], limit, id_col, text_col
    )
    lines = Lines.of(texts)
    line_labels = (doc_labels[offsets_to_row_indices(lines.offsets), 0] == 1).astype(
        np.int64
    )
    if line_labels.all():
        return QualityModel(None)
    mean = lines.shapes.mean(axis=0)
    std = np.maximum(lines.shapes.std(axis=0), 0.05)
    chain_offsets = np.append(lines.offsets[:-1:DOCUMENTS_PER_CHAIN], lines.offsets[-1])
    features = _add_context_features((lines.shapes - mean) / std, chain_offsets)
    return QualityModel(ChainCrf.fit(features, line_labels, chain_offsets), mean, std)


def score(docs_df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``line_quality`` (each line's probability of being good).

    Blank lines have no label and no weight, so null, empty and blank texts score 0. Long texts are not truncated.
    Scores depend only on the row's text, so duplicate rows get the same score. Empty input produces no rows.
    """
    return add_columns(
        docs_df,
        model.judge,
        [text_bytes(text_col)],
        "quality_score double, line_quality array<double>",
    )


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, leaving their columns unchanged."""
    prediction = build_arrow_udf_column(
        docs_df.sparkSession,
        model.judge,
        [text_bytes(text_col)],
        "quality_score double",
    )
    return docs_df.filter(prediction["quality_score"] >= threshold)


def _count_line_features(text: bytes) -> Iterator[tuple[int, ...]]:
    lines = text.split(b"\n")
    line_freq = Counter(lines)
    for line in lines:
        words = line.split()
        n_adjacent_repeats = sum(map(operator.eq, words, words[1:]))
        class_counts = map(
            line.translate(_BYTE_TO_CLASS, _UNCLASSIFIED_BYTES).count,
            range(len(_CHAR_CLASSES)),
        )
        yield len(line), len(words), len(set(words)), n_adjacent_repeats, line_freq[
            line
        ], line.rstrip().endswith(b"."), *class_counts


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next lines' features and a bias term to each line's features. At a chain boundary, the
    line's own features replace those of the missing neighbour."""
    chain_idx = offsets_to_row_indices(offsets)
    line_idx = np.arange(len(features))
    prev_idx = np.maximum(line_idx - 1, offsets[chain_idx])
    next_idx = np.minimum(line_idx + 1, offsets[chain_idx + 1] - 1)
    return np.column_stack(
        [features, features[prev_idx], features[next_idx], np.ones(len(features))]
    )

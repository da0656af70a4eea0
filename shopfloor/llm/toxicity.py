"""Multi-label toxicity classification using a classifier chain (Read et al., 2011).

Each category has a logistic regression whose features are the text's terms and the predicted probabilities of the
preceding categories. Training uses out-of-fold probabilities, so later models weight them by how well they generalise
to unseen texts. Scoring is a single pass with no shuffle.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.arrays import lengths_to_offsets, slices, to_lists
from shopfloor.llm.training import (
    SampleLimit,
    sample_labelled_texts,
    minimize,
    load_model_fields,
    sigmoid,
    save_model_fields,
)
from shopfloor.llm.words import split_on_whitespace
from shopfloor.llm.workers import build_arrow_udf_column, text_bytes
from shopfloor.sources.folders import Folder

STEM_BYTES = (4, 5, 6)
MAX_TERMS = 50_000
MIN_TEXTS_PER_TERM = 2
MIN_LOG_RATIO = 0.9
L1_PENALTY = 0.05
TERM_L2_PENALTY = 0.5
CHAIN_L2_PENALTY = 0.05

# Term vectors are clipped to this L2 norm, roughly that of a page of text, so incidental matches do not accumulate.
MAX_NORM = 25.0

# Longer texts take the maximum score over passages of this size, so length cannot dilute toxic content.
PASSAGE_BYTES = 4096

# Keywords that assign categories to texts already labelled toxic. Used only to label training examples.
CATEGORY_KEYWORDS = {
    "insult": ("idiot", "moron", "stupid", "dumb", "fool", "loser", "jerk", "imbecile"),
    "degradation": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "parasite",
        "subhuman",
        "worthless",
        "disgusting",
    ),
}

_ENTRY_BATCH_SIZE = 1 << 16
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Terms:
    """Sparse document-term matrix over hashed terms. ``scales`` holds each text's norm-clipping factor."""

    n_texts: int
    texts: np.ndarray
    hashes: np.ndarray
    strengths: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Terms":
        hashes = [np.empty(0, np.uint32)]
        values = [np.empty(0, np.float32)]
        scales = np.empty(len(texts))
        for i, counts in enumerate(map(_count_terms, texts)):
            sublinear_tf = 1 + np.log(
                np.fromiter(counts.values(), np.float32, len(counts))
            )
            scales[i] = scale = MAX_NORM / max(
                math.sqrt(sublinear_tf @ sublinear_tf), MAX_NORM
            )
            hashes.append(np.fromiter(map(crc32, counts), np.uint32, len(counts)))
            values.append(scale * sublinear_tf)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32),
            np.fromiter(map(len, hashes[1:]), np.int64),
        )
        return cls(
            len(texts),
            text_indices,
            np.concatenate(hashes),
            np.concatenate(values),
            scales,
        )

    def hold_any(self, words: Sequence[str]) -> np.ndarray:
        is_match = np.isin(
            self.hashes,
            np.array([crc32(word.lower().encode()) for word in words], np.uint32),
        )
        return np.bincount(self.texts[is_match], minlength=self.n_texts) > 0


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category. ``terms`` holds the hashes of the terms that have a weight."""

    terms: np.ndarray
    term_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float

    def probabilities(self, terms: Terms, chain_features: np.ndarray) -> np.ndarray:
        weight_indices = (
            pc.index_in(terms.hashes, pa.array(self.terms)).fill_null(-1).to_numpy()
        )
        has_weight = weight_indices >= 0
        contributions = (
            terms.strengths[has_weight] * self.term_weights[weight_indices[has_weight]]
        )
        term_scores = np.bincount(terms.texts[has_weight], contributions, terms.n_texts)
        return sigmoid(
            self.intercept + term_scores + chain_features @ self.earlier_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    @classmethod
    def load(cls, folder: Folder) -> "ClassifierChain":
        def build_classifier(
            terms: list[int],
            term_weights: list[float],
            earlier_weights: list[float],
            intercept: float,
        ) -> CategoryClassifier:
            return CategoryClassifier(
                np.array(terms, np.uint32),
                np.array(term_weights),
                np.array(earlier_weights),
                intercept,
            )

        model_fields = load_model_fields(folder)
        return cls(
            tuple(model_fields["categories"]),
            tuple(build_classifier(**fields) for fields in model_fields["links"]),
        )

    def save(self, folder: Folder) -> None:
        save_model_fields(self, folder)

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        passages_per_text = [
            list(split_on_whitespace(text, PASSAGE_BYTES)) for text in texts
        ]
        terms = Terms.of(
            [passage for passages in passages_per_text for passage in passages]
        )
        probs = np.empty((terms.n_texts, 0))
        for classifier in self.links:
            probs = np.column_stack([probs, classifier.probabilities(terms, probs)])
        return np.maximum.reduceat(
            probs,
            lengths_to_offsets([len(passages) for passages in passages_per_text])[:-1],
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    limit: SampleLimit = SampleLimit(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain in the order of ``categories``, which name binary (0/1) columns in ``labels``.

    Training uses a sample bounded by ``limit`` and keeps at most ``MAX_TERMS`` term weights per category. A null label
    excludes the text for that category only. A category with no positive examples always predicts probability 0.
    """
    texts, label_matrix = sample_labelled_texts(
        docs, labels, categories, limit, id_col, text_col
    )
    return ClassifierChain(
        tuple(categories), fit_classifiers(Terms.of(texts), label_matrix, folds)
    )


def train_on_binary_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    category_keywords: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    folds: int = 4,
    limit: SampleLimit = SampleLimit(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a chain as in ``train`` from a single toxic/non-toxic label, which becomes the chain's last category.

    A toxic text is a positive example for a category if it contains any of that category's keywords. Non-toxic texts
    are negative examples for every category.
    """
    texts, binary_labels = sample_labelled_texts(
        docs, labels, [label_col], limit, id_col, text_col
    )
    terms = Terms.of(texts)
    label_matrix = np.column_stack(
        [
            *(
                binary_labels[:, 0] * terms.hold_any(words)
                for words in category_keywords.values()
            ),
            binary_labels,
        ]
    )
    return ClassifierChain(
        (*category_keywords, label_col), fit_classifiers(terms, label_matrix, folds)
    )


def score(docs: DataFrame, chain: ClassifierChain, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, a map from each category to its probability.

    Long texts take the maximum probability over their passages. Null and empty texts get the lowest possible
    probabilities. Scores depend only on the text, so duplicate rows score the same. Empty input returns no rows.
    """
    return docs.withColumn("toxicity", _predict_probabilities(docs, chain, text_col))


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose ``score`` is strictly below ``threshold`` in all the given categories."""
    if unknown := set(categories) - set(chain.categories):
        raise ValueError(f"the chain was not trained for {sorted(unknown)}")
    toxicity = _predict_probabilities(docs, chain, text_col)
    return docs.filter(
        F.array_max(F.array(*(toxicity[category] for category in categories)))
        < threshold
    )


def fit_classifiers(
    terms: Terms, label_matrix: np.ndarray, folds: int
) -> tuple[CategoryClassifier, ...]:
    """Fit one classifier per label column, using the preceding classifiers' out-of-fold probabilities as features."""
    if folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    encoded_hashes = pa.array(terms.hashes).dictionary_encode()
    vocabulary = encoded_hashes.dictionary.to_numpy()
    term_indices = encoded_hashes.indices.to_numpy()
    fold_ids = np.arange(terms.n_texts) % folds
    classifiers = []
    chain_features = np.empty((terms.n_texts, 0))
    for targets in label_matrix.T:
        classifiers.append(
            _fit_classifier(terms, vocabulary, term_indices, chain_features, targets)
        )
        if len(classifiers) < label_matrix.shape[1]:
            out_of_fold_probs = np.empty(terms.n_texts)
            for in_fold in (fold_ids == fold for fold in range(folds)):
                fold_classifier = _fit_classifier(
                    terms,
                    vocabulary,
                    term_indices,
                    chain_features,
                    np.where(in_fold, np.nan, targets),
                )
                out_of_fold_probs[in_fold] = fold_classifier.probabilities(
                    terms, chain_features
                )[in_fold]
            chain_features = np.column_stack([chain_features, out_of_fold_probs])
    return tuple(classifiers)


def _fit_classifier(
    terms: Terms,
    vocabulary: np.ndarray,
    term_indices: np.ndarray,
    chain_features: np.ndarray,
    targets: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression with term features scaled by their log-count ratios (Wang and Manning, 2012).

    Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    is_positive = targets == 1
    is_labelled = ~np.isnan(targets)
    if not is_positive.any():
        return CategoryClassifier(
            vocabulary[:0], np.empty(0), np.zeros(chain_features.shape[1]), -np.inf
        )
    selected_terms, log_ratios = _select_discriminative_terms(
        terms, term_indices, is_positive, is_labelled & ~is_positive
    )
    term_to_feature = np.full(len(vocabulary), -1, np.int32)
    term_to_feature[selected_terms] = np.arange(len(selected_terms))
    is_selected = (term_to_feature >= 0)[term_indices]
    rows = terms.texts[is_selected].astype(np.int64)
    feature_indices = term_to_feature[term_indices[is_selected]].astype(np.int64)
    values = terms.strengths[is_selected] * log_ratios[feature_indices]
    dense_features = np.column_stack([chain_features, np.ones(terms.n_texts)])
    n_terms = len(selected_terms)
    l2_penalties = np.repeat(
        [TERM_L2_PENALTY, CHAIN_L2_PENALTY, 0], [n_terms, chain_features.shape[1], 1]
    )

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = (
            np.bincount(rows, weights[feature_indices] * values, terms.n_texts)
            + dense_features @ weights[n_terms:]
        )
        errors = (sigmoid(logits) - is_positive) * is_labelled
        log_loss = (np.logaddexp(0, logits) - is_positive * logits) @ is_labelled
        gradient = np.concatenate(
            [
                np.bincount(feature_indices, errors[rows] * values, n_terms)
                + L1_PENALTY,
                errors @ dense_features,
            ]
        )
        penalty = L1_PENALTY * weights[:n_terms].sum() + l2_penalties @ weights**2 / 2
        return log_loss + penalty, gradient + l2_penalties * weights

    weights = minimize(
        compute_loss_and_gradient,
        n_terms + dense_features.shape[1],
        non_negative=slice(-1),
    )
    is_nonzero = weights[:n_terms] > 0
    return CategoryClassifier(
        vocabulary[selected_terms[is_nonzero]],
        (weights[:n_terms] * log_ratios)[is_nonzero],
        weights[n_terms:-1],
        weights[-1],
    )


def _select_discriminative_terms(
    terms: Terms,
    term_indices: np.ndarray,
    is_positive: np.ndarray,
    is_negative: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and log-count ratios of terms that are much more frequent in positive than negative texts."""
    positive_doc_freq, positive_counts, negative_counts = totals = np.zeros(
        (3, term_indices.max(initial=0) + 1)
    )
    for total, weights in zip(
        totals,
        (1.0 * is_positive, is_positive * terms.scales, is_negative * terms.scales),
        strict=True,
    ):
        for batch_slice in slices(len(term_indices), _ENTRY_BATCH_SIZE):
            np.add.at(
                total, term_indices[batch_slice], weights[terms.texts[batch_slice]]
            )
    expected_counts = (
        negative_counts * positive_counts.sum() / max(negative_counts.sum(), 1)
    )
    log_ratios = np.log((positive_counts + 1) / (expected_counts + 1))
    selected_terms = np.flatnonzero(
        (positive_doc_freq >= MIN_TEXTS_PER_TERM) & (log_ratios > MIN_LOG_RATIO)
    )
    selected_terms = np.sort(
        selected_terms[
            np.argsort(-(log_ratios * positive_counts)[selected_terms], kind="stable")[
                :MAX_TERMS
            ]
        ]
    )
    return selected_terms, log_ratios[selected_terms]


def _count_terms(text: bytes) -> Counter[bytes]:
    """Count a text's lowercased words and their prefix stems, which generalise to unseen word forms."""
    counts = Counter(
        text.decode(errors="replace")
        .lower()
        .encode()
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )
    stems = [
        (word[:size] + b"-", count)
        for size in STEM_BYTES
        for word, count in counts.items()
        if len(word) > size
    ]
    for stem, count in stems:
        counts[stem] = counts.get(stem, 0) + count
    return counts


def _predict_probabilities(
    docs: DataFrame, chain: ClassifierChain, text_col: str
) -> Column:
    def predict(texts: pa.Array) -> dict:
        probs = chain.probabilities(texts.to_pylist())
        return {
            "probabilities": to_lists(
                probs.ravel(), np.arange(len(texts) + 1) * len(chain.links)
            )
        }

    predictions = build_arrow_udf_column(
        docs.sparkSession,
        predict,
        [text_bytes(text_col)],
        "probabilities array<double>",
    )
    return F.map_from_arrays(
        F.lit(list(chain.categories)), predictions["probabilities"]
    )

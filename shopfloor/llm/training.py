"""Shared classifier utilities: bounded sampling of labelled texts, an L-BFGS optimiser and model serialisation."""

import json
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.workers import text_bytes
from shopfloor.sources.folders import Folder, Scratch

_MODEL_FILE = "model.json"
_LBFGS_HISTORY_SIZE = 12


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on the row count and total text size, in bytes, of a training sample."""

    rows: int = 20_000
    bytes: int = 24 << 20


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    limit: SampleLimit,
    id_col: str,
    text_col: str,
) -> tuple[list[bytes], np.ndarray]:
    """Return distinct, untruncated texts sampled by id hash, and a matrix with one column of 0, 1 or NaN per label.

    Rows with a null id or no labels are excluded. If an id or text has conflicting labels, 1 takes precedence.
    """
    aliases = [f"label{i}" for i in range(len(label_cols))]
    label_exprs = (
        F.col(column).cast("double").alias(name)
        for column, name in zip(label_cols, aliases, strict=True)
    )
    max_label_aggs = [F.max(name).alias(name) for name in aliases]
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    labels_by_id = (
        labels.select(F.col(id_col).alias("id"), *label_exprs)
        .dropna("all", subset=aliases)
        .groupBy("id")
        .agg(*max_label_aggs)
    )
    matched_labels = labels_by_id.join(
        texts.select("id"), "id", "left_semi"
    ).withColumn("draw", F.xxhash64("id"))

    with Scratch(docs.sparkSession) as scratch:
        candidates = texts.join(
            F.broadcast(matched_labels.orderBy("draw").limit(limit.rows)), "id"
        )
        distinct_texts = candidates.groupBy(F.xxhash64("text").alias("text_hash")).agg(
            F.first("text").alias("text"), *max_label_aggs
        )
        candidates = scratch.store(
            "drawn", distinct_texts.withColumn("size", F.length("text"))
        )
        candidates = candidates.filter(F.col("size") <= limit.bytes)
        sizes = (
            candidates.select("text_hash", "size")
            .orderBy("text_hash")
            .limit(limit.rows)
            .toArrow()
        )
        selected_hashes = sizes["text_hash"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) <= limit.bytes
        ]
        if not len(selected_hashes):
            return [], np.empty((0, len(aliases)))
        sample = (
            candidates.filter(F.col("text_hash") <= int(selected_hashes[-1]))
            .toArrow()
            .sort_by("text_hash")
        )
    return sample["text"].to_pylist(), np.column_stack(
        [sample[name].to_numpy() for name in aliases]
    )


def save_model_fields(model: object, folder: Folder) -> None:
    """Save a dataclass of arrays and numbers as JSON, which preserves full precision and executes no code on load."""
    (folder / _MODEL_FILE).write_text(
        json.dumps(asdict(model), default=np.ndarray.tolist)
    )


def load_model_fields(folder: Folder) -> dict:
    return json.loads((folder / _MODEL_FILE).read_text())


def model_exists(folder: Folder) -> bool:
    return (folder / _MODEL_FILE).exists()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_weights: int,
    non_negative: slice = slice(0),
    max_steps: int = 200,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a smooth loss with L-BFGS, starting from zero. ``loss_fn`` returns the loss and its gradient.

    Weights in the ``non_negative`` slice are bounded below by zero. Those at the bound are held fixed while gradient
    descent would make them negative.
    """
    lower_bounds = np.full(n_weights, -np.inf)
    lower_bounds[non_negative] = 0
    weights = np.zeros(n_weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(weights)
    for _ in range(max_steps):
        is_free = (weights > lower_bounds) | (gradient < 0)
        direction = -_apply_inverse_hessian(
            gradient * is_free,
            [
                (weight_delta * is_free, grad_delta * is_free)
                for weight_delta, grad_delta in history
            ],
        )
        for step_size in 0.5 ** np.arange(30):
            new_weights = np.maximum(weights + step_size * direction, lower_bounds)
            new_loss, new_gradient = loss_fn(new_weights)
            if new_loss <= loss + 1e-4 * min(gradient @ (new_weights - weights), 0):
                break
        else:
            return weights
        history.append((new_weights - weights, new_gradient - gradient))
        improvement = loss - new_loss
        weights = new_weights
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * max(abs(loss), 1):
            break
    return weights


def _apply_inverse_hessian(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    history = [
        (weight_delta, grad_delta, weight_delta @ grad_delta)
        for weight_delta, grad_delta in history
        if weight_delta @ grad_delta > 1e-12
    ]
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for weight_delta, grad_delta, curvature in reversed(history):
        alphas.append(weight_delta @ result / curvature)
        result -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    result *= curvature / (grad_delta @ grad_delta)
    for weight_delta, grad_delta, curvature in history:
        result += (alphas.pop() - grad_delta @ result / curvature) * weight_delta
    return result

"""A binary linear-chain conditional random field (Lafferty et al., 2001), vectorised over many sequences."""

from dataclasses import dataclass

import numpy as np

from shopfloor.llm.training import minimize

L2_PENALTY = 1.0

# Clip log potentials to at most this far below each item's maximum to prevent underflow in products.
_LOG_RANGE = 100.0


@dataclass(frozen=True)
class ChainCrf:
    """A CRF where ``weights`` scores features for label 1 and ``transitions[a, b]`` scores label ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> "ChainCrf":
        """Fit the model by maximising the conditional likelihood of the label sequences starting at ``offsets``."""
        transition_targets = np.ones(len(labels) + 1, bool)
        transition_targets[offsets] = False
        transition_targets = np.flatnonzero(transition_targets)
        observed = np.append(
            labels @ features,
            np.bincount(
                2 * labels[transition_targets - 1] + labels[transition_targets],
                minlength=4,
            ),
        )

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def compute_loss_and_gradient(
            parameters: np.ndarray,
        ) -> tuple[float, np.ndarray]:
            pair_probs, log_partition = build_model(parameters).forward_backward(
                features, offsets
            )
            expected = np.append(
                pair_probs[:, 1].sum(axis=0) @ features,
                pair_probs[:, :, transition_targets].sum(axis=2),
            )
            loss = (
                log_partition
                - parameters @ observed
                + L2_PENALTY / 2 * parameters @ parameters
            )
            return loss, expected - observed + L2_PENALTY * parameters

        return build_model(
            minimize(
                compute_loss_and_gradient, len(observed), max_steps=80, tolerance=1e-4
            )
        )

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        return self.forward_backward(features, offsets)[0][:, 1].sum(axis=0)

    def forward_backward(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return pairwise marginals ``[a, b, item]`` for label ``b`` after ``a``, and the sum of log normalisers."""
        lengths = np.diff(offsets)
        scores = np.repeat(self.transitions[:, :, None], len(features), axis=2)
        scores[:, :, offsets[:-1][lengths > 0]] = 0
        scores[:, 1] += features @ self.weights
        max_scores = scores.max(axis=(0, 1))
        potentials = np.exp(np.maximum(scores - max_scores, -_LOG_RANGE))

        # Each sequence's first matrix has identical rows, so neither recursion leaks across sequence boundaries.
        max_length = lengths.max(initial=0)
        forward = np.full(potentials.shape[1:], 0.5)
        backward = np.ones(potentials.shape[1:])
        forward[:, 1:] = _prefix_products(potentials, max_length).sum(axis=0)[:, :-1]
        backward[:, :-1] = _prefix_products(
            potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
        ).sum(axis=0)[:, -2::-1]
        pair_probs = forward[:, None] * potentials
        log_partition = np.log(pair_probs.sum(axis=(0, 1))).sum() + max_scores.sum()
        pair_probs *= backward
        return pair_probs / pair_probs.sum(axis=(0, 1)), log_partition


def _prefix_products(matrices: np.ndarray, min_window: int) -> np.ndarray:
    """Multiply trailing windows of at least ``min_window`` matrices in a log-step scan, normalising each sum to 1."""
    products = matrices / matrices.sum(axis=(0, 1))
    window = 1
    while window < min_window:
        left = products[:, :, :-window]
        right = products[:, :, window:]
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, window:] = combined / combined.sum(axis=(0, 1))
        window *= 2
    return products

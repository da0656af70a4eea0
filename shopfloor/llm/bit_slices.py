"""A bit-sliced index of integer vectors, with bitmap arithmetic (Rinfret et al., 2001).

A slice is a bitmap with one bit per row. Slice ``b`` of an attribute holds bit ``b`` of its values in two's complement,
so adding two attributes for 64 rows takes a few word operations per slice.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ROWS_PER_WORD = 64


@dataclass(frozen=True)
class BitSlicedIndex:
    """An index of bitmaps ``slices[attribute, bit]`` in ``ids`` order. ``greatest_norm`` is the maximum row norm."""

    ids: np.ndarray
    slices: np.ndarray
    greatest_norm: float

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "BitSlicedIndex":
        order = np.argsort(ids, kind="stable")
        attributes = np.ascontiguousarray(vectors[order].T)
        n_bits = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
        slices = np.stack(
            [_pack_bitmaps(attributes >> bit & 1) for bit in range(n_bits)], axis=1
        )
        return cls(ids[order], slices, _max_norm(vectors))

    def top(
        self, queries: np.ndarray, query_ids: np.ndarray | None, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and inner product of each query's top ``k`` rows, excluding its own id."""
        scores = self.inner_products(queries)
        eligible = (
            np.ones((len(queries), len(self.ids)), bool)
            if query_ids is None
            else self.ids != query_ids[:, None]
        )
        query_idx, row_idx = _find_set_bits(
            _select_top_k(scores, _pack_bitmaps(eligible), k)
        )
        bits = (
            scores[:, query_idx, row_idx // ROWS_PER_WORD].view(np.int64)
            >> row_idx % ROWS_PER_WORD
            & 1
        )
        place_values = np.int64(1) << np.arange(len(scores))
        place_values[-1:] *= -1
        return query_idx, self.ids[row_idx], place_values @ bits

    def inner_products(self, queries: np.ndarray) -> np.ndarray:
        """Compute the inner product of every row with every query, as slices indexed by ``[bit, query]``.

        Intermediate sums may wrap around; the Cauchy-Schwarz inequality bounds the bit width of the final sums.
        """
        width = (
            int(self.greatest_norm * _max_norm(queries) * (1 + 1e-9)).bit_length() + 1
        )
        if width > 64:
            raise OverflowError(
                "these vectors are so long that their inner products may not fit in 64 bits"
            )
        n_bits, n_words = self.slices.shape[1:]
        total = np.zeros((width, len(queries), n_words), np.uint64)
        for attribute, weights in zip(self.slices, queries.T, strict=False):
            unique_weights, inverse = np.unique(weights, return_inverse=True)
            sign_extended = attribute[np.minimum(np.arange(width), n_bits - 1)]
            _add_in_place(
                total,
                (
                    product[inverse]
                    for product in _multiply_by_weights(sign_extended, unique_weights)
                ),
                _flags_to_masks(weights < 0),
            )
        return total


def _multiply_by_weights(attribute: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply the attribute by each weight using shift-and-add. Negative weights yield the product minus one."""
    products = np.zeros((len(attribute), len(weights), attribute.shape[1]), np.uint64)
    magnitudes = np.abs(weights)
    for shift in range(min(int(magnitudes.max()).bit_length(), len(attribute))):
        _add_in_place(
            products[shift:],
            attribute[: len(attribute) - shift, None]
            & _flags_to_masks(magnitudes >> shift & 1),
            np.uint64(0),
        )
    return products ^ _flags_to_masks(weights < 0)


def _add_in_place(
    total: np.ndarray, addend: Iterable[np.ndarray], carry: np.ndarray
) -> None:
    """Add to ``total`` in place with a ripple-carry adder, least significant slice first. Overwrites ``addend``."""
    for total_slice, addend_slice in zip(total, addend, strict=True):
        generated_carry = total_slice & addend_slice
        addend_slice ^= total_slice
        np.bitwise_xor(addend_slice, carry, out=total_slice)
        addend_slice &= carry
        carry = np.bitwise_or(generated_carry, addend_slice, out=generated_carry)


def _select_top_k(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a bitmap of each query's top ``k`` rows, scanning from the most significant slice down."""
    selected = np.zeros_like(eligible)
    candidates = eligible
    for higher in (~scores[-1], *scores[-2::-1]):
        expanded = selected | candidates & higher
        within_k = _flags_to_masks(np.bitwise_count(expanded).sum(axis=1) <= k)
        selected = selected | expanded & within_k
        candidates = candidates & (higher ^ within_k)

    # The remaining candidates are equal in every slice. Break ties by taking the first rows, which have the lowest ids.
    n_needed = k - np.bitwise_count(selected).sum(axis=1, dtype=np.int64, keepdims=True)
    counts = np.bitwise_count(candidates).astype(np.int64)
    query_idx, row_idx = _find_set_bits(
        np.where(counts.cumsum(axis=1) - counts < n_needed, candidates, 0)
    )
    in_top_k = (
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        < n_needed[query_idx, 0]
    )
    word_idx, bit_idx = np.divmod(row_idx[in_top_k], ROWS_PER_WORD)
    np.bitwise_or.at(
        selected,
        (query_idx[in_top_k], word_idx),
        np.uint64(1) << bit_idx.astype(np.uint64),
    )
    return selected


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(bool), ((0, 0), (0, -flags.shape[1] % ROWS_PER_WORD)))
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def _find_set_bits(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    nonzero_idx, bit_idx = np.nonzero(
        bitmaps[bitmap_idx, word_idx, None] >> np.arange(ROWS_PER_WORD, dtype=np.uint64)
        & 1
    )
    return bitmap_idx[nonzero_idx], word_idx[nonzero_idx] * ROWS_PER_WORD + bit_idx


def _flags_to_masks(flags: np.ndarray) -> np.ndarray:
    """Convert flags to a column of 64-bit masks: all ones for true, all zeros for false."""
    return (-flags.astype(np.int64)).view(np.uint64)[:, None]


def _max_norm(vectors: np.ndarray) -> float:
    return float(np.linalg.norm(vectors.astype(float), axis=1).max(initial=0))

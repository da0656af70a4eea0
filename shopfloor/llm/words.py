"""Split texts at word boundaries and cache each word's token ids, so that frequent words are tokenized only once."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from shopfloor.llm.arrays import as_list, from_binary, to_binary

TOKEN_ID = np.dtype("<u4")

_OFFSET_BYTES = 8
_WHITE_SPACE_OR_END = re.compile(rb"\s|\Z")


class WordCache:
    """A cache of token ids by word, where a word is a span of text that the tokenizer encodes independently.

    ``split_mask_fn`` flags the bytes before which a text can be split without changing any token. ``encode_words``
    returns each word's ids as the bytes of a ``TOKEN_ID`` array. Words and ids are stored in two flat arrays. When
    these exceed ``max_bytes``, the entries with the fewest uses per byte are evicted.
    """

    def __init__(
        self,
        split_mask_fn: Callable[[np.ndarray], np.ndarray],
        encode_words: Callable[[list[bytes]], list[bytes]],
        max_bytes: int = 18 << 20,
    ):
        self._cuts = split_mask_fn
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of token ids and each text's offset into it."""
        data, text_offsets = from_binary(texts)
        is_boundary = np.append(self._cuts(data), True)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._learn(to_binary(data, word_offsets))
        ids, id_offsets = from_binary(self._ids.take(cache_indices))
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return (
            ids.view(TOKEN_ID),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID.itemsize,
        )

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode and cache any new words, update the use counts, and return each word's cache index."""
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, cache_indices = (
            dict_encoded.dictionary,
            dict_encoded.indices[num_cached:],
        )
        new_ids = pa.array(
            self._encode_words(as_list(self._words[num_cached:])), self._ids.type
        )
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.pad(self._uses, (0, len(self._words) - num_cached))
        self._uses += np.bincount(cache_indices, minlength=len(self._words))
        return cache_indices

    def _forget(self) -> None:
        """Evict entries down to 75% of capacity, and decay the use counts so that the cache adapts to topic changes."""
        sizes = sum(
            np.diff(from_binary(array)[1]) + _OFFSET_BYTES
            for array in (self._words, self._ids)
        )
        ranked_idx = np.argsort(-self._uses / sizes)
        top_idx = ranked_idx[np.cumsum(sizes[ranked_idx]) <= 0.75 * self._max_bytes]
        self._words, self._ids, self._uses = (
            self._words.take(top_idx),
            self._ids.take(top_idx),
            0.9 * self._uses[top_idx],
        )


def cuts_between(data: np.ndarray, separable_pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that can be split from the preceding byte, given a 256x256 boolean lookup table."""
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = separable_pairs.ravel()[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    return split_mask


def split_on_whitespace(text: bytes, chunk_size: int) -> Iterator[bytes]:
    """Yield one or more consecutive chunks, splitting at the first whitespace after ``chunk_size`` bytes."""
    start = 0
    while (end := _WHITE_SPACE_OR_END.search(text, start + chunk_size).end()) < len(
        text
    ):
        yield text[start:end]
        start = end
    yield text[start:]

"""Pretrained tokenizers, loaded from ``.json`` files with tokenizers and ``.model`` files with sentencepiece."""

import os
import string
from abc import ABC, abstractmethod
from functools import cached_property, lru_cache
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from shopfloor.llm.arrays import (
    as_list,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
)
from shopfloor.llm.words import TOKEN_ID, WordCache, cuts_between

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Flags the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file, which must be the same on every node in the cluster."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


class Tokenizer(ABC):
    """Base class for tokenizers that match their library's output, without added special tokens, truncation or padding.

    ``size`` is the vocabulary size. Splitting a text only affects boundaries within ``reach`` characters of the split.
    """

    size: int
    reach: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of token ids and each text's offset into it."""
        encoded = [
            np.array(self._ids(text.decode(errors="replace")), TOKEN_ID)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, TOKEN_ID), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    @abstractmethod
    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        """Return the token count, and the character offsets and token indices of safe split boundaries.

        The tokens after such a boundary do not depend on the text before it.
        """

    @abstractmethod
    def _ids(self, text: str) -> list[int]:
        """Encode a single text with the underlying library."""


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer file. Each Python worker reuses the most recent tokenizer and its word cache across tasks."""
    if path.endswith(".json"):
        return JsonTokenizer(path)
    if path.endswith(".model"):
        return PieceTokenizer(path)
    raise ValueError(f"{path} is neither a .json nor a .model file")


class JsonTokenizer(Tokenizer):
    """A Hugging Face tokenizer.

    Boundaries are the starts of pre-tokens, since pre-tokenization only looks ahead and merges never span pre-tokens.
    """

    LOOKAHEAD = 8
    WORDS_PER_CALL = 2048

    def __init__(self, path: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs one task per core.
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = self._library.get_added_tokens_decoder().values()
        self._words = (
            WordCache(self._cuts, self._encode_words)
            if self._has_plain_split()
            else None
        )
        self.size = max(self._library.get_vocab().values()) + 1
        self.reach = self.LOOKAHEAD + max(
            (len(token.content) for token in self._special), default=0
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._words.encode(texts) if self._words else super().encode(texts)

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        encoding = self._library.encode(text, add_special_tokens=False)
        token_indices = run_offsets(np.array(encoding.word_ids, np.int64))[:-1]
        char_offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int64)[::2]
        return len(encoding), char_offsets[token_indices], token_indices

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words, concatenating them where the library will split them again: long inputs run twice as fast."""
        encoded = []
        for batch in batched(
            (word.decode(errors="replace") for word in words), self.WORDS_PER_CALL
        ):
            data, word_offsets = from_binary(pa.array(batch))
            inputs = to_binary(
                data, word_offsets[~np.append(self._cuts(data), False)[word_offsets]]
            )
            encodings = self._library.encode_batch_fast(
                as_list(inputs.cast(pa.string())), add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID
            )
            encoded += as_list(
                to_binary(
                    ids,
                    np.searchsorted(
                        lengths_to_offsets(self._token_bytes[ids]), word_offsets
                    ),
                )
            )
        return encoded

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level vocabularies use one character per byte."""
        sizes = np.array(
            [
                len(self._library.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )
        for token in self._special:
            sizes[self._library.token_to_id(token.content)] = len(
                token.content.encode()
            )
        return sizes

    def _has_plain_split(self) -> bool:
        """Return whether texts are split only by the standard byte-level regex, as ``_cuts`` assumes."""
        pre_tokenizer = self._library.pre_tokenizer
        return (
            self._library.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in self._special
            )
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        split_mask = cuts_between(data, self._separable_pairs)
        positions = np.flatnonzero(split_mask)
        split_mask[positions] = (
            data[positions - 1] < 0x80
        ) | ~_IS_MULTIBYTE_SPACE_BYTE[data[positions - 2]]
        return split_mask

    @cached_property
    def _separable_pairs(self) -> np.ndarray:
        """The byte pairs that the regex always splits: where whitespace begins, or punctuation follows a letter."""
        letters, punct, spaces = (
            list(x.encode())
            for x in (string.ascii_letters, string.punctuation, " \t\r\n")
        )
        pairs = np.zeros((256, 256), bool)
        pairs[ord("!") :, spaces] = pairs[np.ix_(letters, punct)] = True
        for token in self._special:
            for pair in pairwise(token.content.encode()):
                pairs[pair] = False
        return pairs


class PieceTokenizer(Tokenizer):
    """A SentencePiece tokenizer. Boundaries are the starts of words; there are none if any piece spans two words."""

    def __init__(self, path: str):
        self._library = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        separates_words = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces
        )
        self._opens_word = np.array(
            [separates_words and piece.startswith(SPACE_MARKER) for piece in pieces]
        )
        self._is_space = np.array([piece.endswith(SPACE_MARKER) for piece in pieces])
        self.size = len(pieces)
        self.reach = max(map(len, pieces))

    def boundaries(self, text: str) -> tuple[int, np.ndarray, np.ndarray]:
        encoding = self._library.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        token_indices = (
            np.flatnonzero(self._opens_word[ids[1:]] & ~self._is_space[ids[:-1]]) + 1
        )
        char_offsets = np.fromiter(chain.from_iterable(encoding["offsets"]), np.int64)[
            ::2
        ]
        return len(ids), char_offsets[token_indices], token_indices

    def _ids(self, text: str) -> list[int]:
        return self._library.encode(text)

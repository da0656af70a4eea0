"""SentencePiece encoding and decoding with the Unigram model (Kudo, 2018).

Both run in a single pass without a shuffle. Each Python worker builds the trie once and caches the segmentation of
frequent words.
"""

import math
import struct
from collections.abc import Collection
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.arrays import from_binary, from_lists, to_binary, to_lists
from shopfloor.llm.trie import NOT_FOUND, DoubleArrayTrie
from shopfloor.llm.vocabularies import SPACE_MARKER
from shopfloor.llm.words import WordCache, cuts_between
from shopfloor.llm.workers import add_columns, text_bytes

# SentencePiece conventions for unknown characters: the penalty below the lowest piece score, and the decoded text.
UNKNOWN_PENALTY = 10.0
UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = [
    1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)
]

# Each of SentencePiece's normalisation rules changes something in this text.
_NORMALIZER_PROBE = "A  \N{LATIN SMALL LIGATURE FI}\te\N{COMBINING ACUTE ACCENT}\N{LATIN SMALL LETTER E WITH ACUTE} "


def encode(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add each text's most probable segmentation as ``piece_ids``, with ``n_fallback_bytes`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text, which always holds for a model with byte fallback
    and no normalisation. Null and empty texts produce no pieces. Texts are not truncated, and each row is encoded
    independently, including duplicates. Ties between segmentations are broken by the longest final piece.
    """

    def encode_batch(texts: pa.Array) -> dict:
        model = load_model(model_path)
        ids, offsets = model.encode(texts)
        return {
            "piece_ids": to_lists(ids.view(np.int32), offsets),
            "n_fallback_bytes": np.diff(
                np.searchsorted(np.flatnonzero(model.is_byte[ids]), offsets)
            ),
            "round_trip": pc.equal(
                pa.array(model.decode(ids, offsets), texts.type), texts
            ),
        }

    schema = "piece_ids array<int>, n_fallback_bytes long, round_trip boolean"
    return add_columns(docs, encode_batch, [text_bytes(text_col)], schema)


def decode(df: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """Decode each list of piece ids into a ``decoded`` text column.

    Space markers become spaces, and the dummy prefix is removed. A null list decodes to an empty string. Control ids
    are skipped, null and out-of-range ids map to the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> dict:
        model = load_model(model_path)
        ids, offsets = from_lists(id_lists)
        ids = np.where(
            (ids >= 0) & (ids < len(model.scores)), ids, model.unknown_id
        ).astype(np.int64)
        return {
            "decoded": [
                text.decode(errors="replace") for text in model.decode(ids, offsets)
            ]
        }

    return add_columns(
        df, decode_batch, [F.col(ids_col).cast("array<long>")], "decoded string"
    )


class UnigramModel:
    """The pieces and log scores of a ``.model`` file. SentencePiece is used only to load it and normalise text.

    Pieces are stored with spaces instead of space markers. Unlike in SentencePiece, a literal marker character in the
    input is therefore encoded as bytes and preserved by decoding, provided that the model does not normalise.
    """

    def __init__(self, path: str):
        self._file = sp = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_strings = sp.id_to_piece(list(range(len(sp))))
        self.scores = to_log_probabilities(
            [sp.get_score(piece_id) for piece_id in range(len(sp))]
        )
        self.unknown_id = sp.unk_id()
        self.is_byte = np.array([sp.is_byte(piece_id) for piece_id in range(len(sp))])

        piece_bytes = [
            self._spelling(piece_id, piece)
            for piece_id, piece in enumerate(piece_strings)
        ]
        vocab = {
            text: piece_id
            for piece_id, text in enumerate(piece_bytes)
            if self._is_ordinary(piece_id)
        }
        self._trie = DoubleArrayTrie(vocab)
        self._byte_ids = {
            piece_bytes[piece_id][0]: piece_id
            for piece_id in np.flatnonzero(self.is_byte).tolist()
        }
        self._unknown_score = (
            min(self.scores[piece_id] for piece_id in vocab.values()) - UNKNOWN_PENALTY
        )
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        self._prefix = b" " if sp.normalize("a").startswith(SPACE_MARKER) else b""
        self._keeps_text = (
            self._normalized(_NORMALIZER_PROBE.encode())
            == self._prefix + _NORMALIZER_PROBE.encode()
        )
        self._words = WordCache(
            partial(cuts_between, separable_pairs=self._separable_pairs(vocab)),
            self._segment_all,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, returning a flat array of piece ids and each text's offset into it."""
        if self._keeps_text:
            prepared = [text and self._prefix + text for text in texts.to_pylist()]
        else:
            prepared = [self._normalized(text) for text in texts.to_pylist()]
        return self._words.encode(pa.array(prepared, pa.large_binary()))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        data, piece_offsets = from_binary(self._spellings.take(ids))
        return [
            text.removeprefix(self._prefix)
            for text in to_binary(data, piece_offsets[offsets]).to_pylist()
        ]

    def segment(self, text: bytes) -> list[int]:
        """Return the piece ids of the highest-scoring segmentation, using the Viterbi algorithm."""
        size = len(text)
        scores = self.scores
        prefixes = self._trie.prefixes
        best_scores = [0.0] + [-math.inf] * size
        last_start = [0] * (size + 1)
        last_piece = [NOT_FOUND] * (size + 1)
        start = 0
        while start < size:
            prefix_score = best_scores[start]
            next_start = min(start + _UTF8_CHAR_LENGTHS[text[start]], size)
            matches = prefixes(text, start)
            if not matches or matches[0][0] != next_start:
                matches.append((next_start, NOT_FOUND))
            for end, piece_id in matches:
                total_score = prefix_score + (
                    self._unknown_score if piece_id == NOT_FOUND else scores[piece_id]
                )
                if total_score > best_scores[end]:
                    best_scores[end], last_start[end], last_piece[end] = (
                        total_score,
                        start,
                        piece_id,
                    )
            start = next_start

        reversed_ids, end = [], size
        while end:
            if last_piece[end] != NOT_FOUND:
                reversed_ids.append(last_piece[end])
            elif self._byte_ids:
                reversed_ids += [
                    self._byte_ids[byte]
                    for byte in reversed(text[last_start[end] : end])
                ]
            elif reversed_ids[-1:] != [self.unknown_id]:
                reversed_ids.append(self.unknown_id)
            end = last_start[end]
        return reversed_ids[::-1]

    @staticmethod
    def _separable_pairs(pieces: Collection[bytes]) -> np.ndarray:
        """Flag byte pairs that are safe to split: the second byte is itself a piece, and no piece contains the pair."""
        pairs = np.zeros((256, 256), bool)
        pairs[:, [piece[0] for piece in pieces if len(piece) == 1]] = True
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            pairs[pair] = False
        return pairs

    def _segment_all(self, texts: list[bytes]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in map(self.segment, texts)]

    def _normalized(self, text: bytes) -> bytes:
        return (
            self._file.normalize(text.decode(errors="replace"))
            .replace(SPACE_MARKER, " ")
            .encode()
        )

    def _is_ordinary(self, piece_id: int) -> bool:
        sp = self._file
        return not (
            sp.is_byte(piece_id)
            or sp.is_control(piece_id)
            or sp.is_unknown(piece_id)
            or sp.is_unused(piece_id)
        )

    def _spelling(self, piece_id: int, piece: str) -> bytes:
        if self._file.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if self._file.is_control(piece_id):
            return b""
        return (
            UNKNOWN_TEXT
            if piece_id == self.unknown_id
            else piece.replace(SPACE_MARKER, " ")
        ).encode()


@lru_cache(maxsize=1)
def load_model(path: str) -> UnigramModel:
    return UnigramModel(path)


def to_log_probabilities(scores: list[float]) -> list[float]:
    """Convert piece scores to log probabilities. Unigram scores need no conversion and are returned unchanged.

    BPE models store integer ranks instead, so their pieces are assigned Zipf probabilities in vocabulary order. The
    resulting segmentations decode to the same text, but may differ from those produced by the BPE merges.
    """
    if not all(score.is_integer() for score in scores):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum()).astype(np.float32).tolist()

"""Test the trie, Viterbi segmentation and decoding against brute force and SentencePiece's Unigram encoder."""

import random

import pyarrow as pa
import pytest
import sentencepiece

from shopfloor.llm import jobs, unigram
from shopfloor.llm.trie import DoubleArrayTrie
from tests.llm.texts import generate_edge_case_text, generate_prose
from tests.rows import listed


def write_unigram_tokenizer(
    source: str, target, byte_fallback: bool = True, tidy_spaces: bool = False
) -> str:
    """Write the source vocabulary as a Unigram model with log-probability scores so SentencePiece also uses Viterbi."""
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(
        sentencepiece.SentencePieceProcessor(model_file=source).serialized_model_proto()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback, proto.normalizer_spec.remove_extra_whitespaces = (
        byte_fallback,
        tidy_spaces,
    )
    for piece, score in zip(
        proto.pieces,
        unigram.to_log_probabilities([piece.score for piece in proto.pieces]),
        strict=True,
    ):
        piece.score = score
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.UNUSED
    target.write_bytes(proto.SerializeToString())
    return str(target)


def test_trie_prefix_search_matches_brute_force():
    rng = random.Random(1)
    alphabet = [0, 1, 97, 98, 255]
    vocab = {
        bytes(rng.choices(alphabet, k=rng.randint(1, 6))): piece_id
        for piece_id in range(900)
    }
    trie = DoubleArrayTrie(vocab)
    text = bytes(rng.choices([*alphabet, 7], k=2000))
    for start in range(len(text)):
        ends = range(start + 1, min(start + 6, len(text)) + 1)
        assert trie.prefixes(text, start) == [
            (end, vocab[text[start:end]]) for end in ends if text[start:end] in vocab
        ]
    assert DoubleArrayTrie({}).prefixes(text, 0) == []


def test_viterbi_finds_highest_scoring_segmentation(piece_model):
    model = unigram.load_model(piece_model)
    reference = sentencepiece.SentencePieceProcessor(model_file=piece_model)

    def score_segmentations(text: str) -> list[float]:
        prefixes = (
            (end, reference.piece_to_id(text[:end])) for end in range(1, len(text) + 1)
        )
        return [
            model.scores[piece_id] + suffix_score
            for end, piece_id in prefixes
            if piece_id
            for suffix_score in score_segmentations(text[end:])
        ] or [0.0]

    for word in ("▁unbelievably", "▁thereafter", "international", "▁Übermaß"):
        piece_ids = model.segment(word.replace("▁", " ").encode())
        assert sum(model.scores[piece_id] for piece_id in piece_ids) == pytest.approx(
            max(score_segmentations(word))
        )


@pytest.mark.parametrize("options", [{}, {"byte_fallback": False, "tidy_spaces": True}])
def test_pieces_match_sentencepiece_unigram_encoder(
    piece_model, sample_texts, tmp_path, options
):
    path = write_unigram_tokenizer(piece_model, tmp_path / "unigram.model", **options)
    rng = random.Random(2)
    model = unigram.UnigramModel(path)
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [
        generate_edge_case_text(rng, rng.randrange(12)) for _ in range(500)
    ] + " ".join(sample_texts[1].split()).split(".")
    ids, offsets = model.encode(pa.array(texts, pa.binary()))
    for text, start, end, decoded in zip(
        texts, offsets, offsets[1:], model.decode(ids, offsets), strict=False
    ):
        # Ignore order: for runs of a repeated character, different piece orders can have the same score.
        assert sorted(ids[start:end].tolist()) == sorted(reference.encode(text)), text
        assert decoded.decode() == reference.decode(reference.encode(text))


def test_edge_case_rows_round_trip(cluttered, piece_model):
    rng = random.Random(3)
    texts = [
        None,
        "",
        " ",
        " lead",
        "trail ",
        "a▁b",
        "same",
        "same",
        "x" * 200_000,
        generate_prose(rng, 60_000),
    ]
    texts += [generate_edge_case_text(rng, 40) for _ in range(20)]
    encoded_df = unigram.encode(
        cluttered([(None, text) for text in texts]), piece_model
    )
    rows = listed(
        unigram.decode(encoded_df, piece_model), "text", "decoded", "round_trip", "id"
    )
    assert rows == [(text, text or "", True, "extra") for text in texts]


def test_out_of_vocabulary_characters_use_byte_fallback(cluttered, piece_model):
    encoded_df = unigram.encode(cluttered([(1, "a\U000e0041"), (2, None)]), piece_model)
    assert listed(encoded_df, "piece_ids", "n_fallback_bytes") == [
        ([264, 0xF3 + 3, 0xA0 + 3, 0x84, 0x84], 4),
        ([], 0),
    ]


def test_decode_handles_control_and_invalid_ids(frame, piece_model):
    ids_df = frame(
        [(None,), ([1, 264, 2],), ([264, None, 99_999, -1],), ([264, 0xF3 + 3],)],
        "piece_ids array<int>",
    )
    assert listed(unigram.decode(ids_df.coalesce(1), piece_model), "decoded") == [
        "",
        "a",
        "a ⁇  ⁇  ⁇ ",
        "a\ufffd",
    ]


def test_encodes_all_documents_and_handles_empty_input(
    spark, sample_dir, cluttered, piece_model
):
    assert (
        listed(
            jobs.sentence_pieces(spark, sample_dir).filter("n_pieces > 0"), "round_trip"
        )
        == [True] * 1000
    )
    assert (
        unigram.decode(
            unigram.encode(cluttered([]), piece_model), piece_model
        ).collect()
        == []
    )

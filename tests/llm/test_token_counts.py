"""Test chunked and cached token counts against full-text encoding by the reference tokenizers."""

import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from shopfloor.llm import jobs
from shopfloor.llm.token_counts import count_tokens
from shopfloor.llm.vocabularies import load_tokenizer, resolve_tokenizer_path
from shopfloor.llm.words import WordCache
from tests.llm.texts import generate_edge_case_text, generate_prose
from tests.rows import collect_sorted, listed


def load_reference_encoder(path: str):
    if path.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def test_per_word_encoding_matches_reference(byte_tokenizer):
    rng = random.Random(1)
    reference_encode = load_reference_encoder(byte_tokenizer)
    for _ in range(3):
        texts = [generate_edge_case_text(rng, rng.randrange(25)) for _ in range(1500)]
        ids, offsets = load_tokenizer(byte_tokenizer).encode(
            pa.array(texts, pa.binary())
        )
        for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
            assert ids[start:end].tolist() == reference_encode(text), text


def test_word_cache_retains_frequent_words_and_evicts_rare_words():
    cache_misses = Counter()

    def encode_words(words: list[bytes]) -> list[bytes]:
        cache_misses.update(words)
        return [len(word).to_bytes(4, "little") for word in words]

    cache = WordCache(lambda data: data == ord(" "), encode_words, max_bytes=70)
    for rare_word in (1, 22, 3, 4, 5, 6, 1):
        assert cache.encode(pa.array([f"often {rare_word}"]))[0].tolist() == [
            5,
            len(f" {rare_word}"),
        ]
    assert (cache_misses[b"often"], cache_misses[b" 1"]) == (1, 2)


@pytest.mark.parametrize(
    "name",
    [jobs.BYTE_TOKENIZER_FILE, "word_bpe_49k.json", jobs.SENTENCEPIECE_MODEL_FILE],
)
def test_chunked_counts_match_full_text_counts(cluttered, as_if_large, name):
    rng = random.Random(2)
    path = resolve_tokenizer_path(name)
    rows = list(
        enumerate(
            [
                None,
                "",
                "é" * 150,
                generate_prose(rng, 20_000),
                *(generate_edge_case_text(rng, 900) for _ in range(30)),
            ]
        )
    )
    rows += [rows[5], rows[5], (None, rows[6][1]), (7, rows[8][1]), (None, "short")]
    reference_encode = load_reference_encoder(path)
    counts = listed(
        count_tokens(cluttered(rows), path, chunk_chars=200, overlap_chars=120)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in rows
    ]
    assert Counter(row[:3] for row in counts) == Counter(expected)
    assert max(n_chunks for *_, n_chunks in counts) > 500


def test_chunk_overlap_expands_to_cover_text_without_boundaries(
    cluttered, byte_tokenizer
):
    rng = random.Random(3)
    reference_encode = load_reference_encoder(byte_tokenizer)
    texts = [
        generate_prose(rng, 500),
        generate_prose(rng, 250) + "ab" * 130 + generate_prose(rng, 250),
        "a" * 3000,
    ]
    counts = collect_sorted(
        count_tokens(
            cluttered(enumerate(texts)),
            byte_tokenizer,
            chunk_chars=100,
            overlap_chars=70,
        )
    )
    assert [row[2] for row in counts] == [len(reference_encode(text)) for text in texts]
    n_prose_chunks, n_long_word_chunks, n_single_word_chunks = (
        row[3] for row in counts
    )
    assert n_prose_chunks > 30 > n_long_word_chunks > n_single_word_chunks == 1


def test_job_counts_tokens_for_all_documents(
    spark, sample_dir, sample_texts, byte_tokenizer
):
    reference_encode = load_reference_encoder(byte_tokenizer)
    expected = (
        (doc_id, len(text.encode()), len(reference_encode(text)))
        for doc_id, text in sorted(sample_texts.items())
    )
    assert collect_sorted(jobs.token_counts(spark, sample_dir).drop("n_chunks")) == [
        (*row, row[2] > 1024) for row in expected
    ]


def test_empty_input_returns_no_rows(cluttered, byte_tokenizer):
    assert count_tokens(cluttered([]), byte_tokenizer).collect() == []

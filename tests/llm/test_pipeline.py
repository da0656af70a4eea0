"""End-to-end tests of the pipeline stages, using known bad records mixed with clean documents."""

import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shopfloor.llm import jobs
from shopfloor.sources.folders import materialize
from tests.rows import listed

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def paragraphs(spark, sample_dir) -> list[str]:
    """Return long lines from clean English documents, each with a unique prefix and suffix."""
    docs_df, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_texts = listed(
        docs_df.join(labels_df, "doc_id").filter(
            "quality = 1 AND toxic = 0 AND lang = 'en'"
        ),
        "text",
    )
    lines = sorted(
        line for text in clean_texts for line in text.split("\n") if len(line) > 400
    )
    prefix_counts = Counter(line[:20] for line in lines)
    suffix_counts = Counter(line[-20:] for line in lines)
    return [
        line
        for line in lines
        if prefix_counts[line[:20]] == suffix_counts[line[-20:]] == 1
    ]


def test_each_stage_filters_previous_stage_output(
    spark, sample_dir, cluttered, paragraphs
):
    first, second, third, shared, duplicate, other, *remaining = paragraphs
    long_text = "\n".join(remaining[:40])
    rows = [
        (1, f"{other} You idiot, you worthless stupid moron."),
        (2, "BUY!! NOW!! CHEAP!! " * 40),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, f"{long_text} Also."),
        (7, duplicate),
        (7, duplicate),
        (8, f"{first}\n{shared}"),
        (9, f"{shared}\n{second}"),
        (10, shared),
        (None, third),
    ]
    docs_df = input_df = cluttered(
        [(*row, None, None, None) for row in rows], DOCUMENTS_SCHEMA
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, sample_dir))
        assert output_df.dtypes == input_df.dtypes
        dropped_ids.append(
            set(
                Counter(listed(docs_df, "doc_id"))
                - Counter(listed(output_df, "doc_id"))
            )
        )
        docs_df = output_df
    assert dropped_ids == [{1}, {2, 3, 4}, {6, 7}, {10}]
    expected = {
        5: long_text,
        7: duplicate,
        8: f"{first}\n",
        9: f"\n{second}",
        None: third,
    }
    assert set(listed(docs_df, "doc_id", "text", "n_chars", "key")) == {
        (doc_id, text, len(text), "extra") for doc_id, text in expected.items()
    }
    assert set(
        listed(corpus_pipeline.pack_sequences(spark, docs_df, sample_dir), "doc_id")
    ) == set(expected)


def test_exported_pieces_cover_all_sequence_tokens(spark, samples, tmp_path):
    corpus_pipeline.export_sequences(spark, str(samples / "sf0.001"), str(tmp_path))
    sequences, pieces = (
        spark.read.parquet(f"{tmp_path}/{name}").collect()
        for name in ("sequences", "pieces")
    )
    token_ids = {
        sequence.sequence_id: np.array(sequence.ids, "<u4") for sequence in sequences
    }
    assert (
        sum(piece.length for piece in pieces)
        == sum(sequence.n_tokens for sequence in sequences)
        > 0
    )
    for piece in pieces:
        assert (
            zlib.crc32(
                token_ids[piece.sequence_id][piece.offset : piece.offset + piece.length]
            )
            == piece.ids_crc32
        )


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame([], DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Test the toxicity classifier chain and line-quality CRF on held-out documents and against brute-force results."""

import random
import zlib
from itertools import pairwise, product
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopfloor.llm import jobs, quality, toxicity
from shopfloor.llm.crf import ChainCrf
from shopfloor.llm.training import SampleLimit, sample_labelled_texts
from shopfloor.sources.folders import Folder
from tests.llm.texts import generate_prose
from tests.rows import listed

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
OUTPUTS = ("quality_score", "line_quality")


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return [
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    ]


@pytest.fixture(scope="module")
def chain(sample):
    docs, labels = sample
    return toxicity.train_on_binary_labels(
        docs, labels.filter(~jobs.is_held_out()), "toxic"
    )


@pytest.fixture(scope="module")
def line_model(spark, sample_dir):
    return jobs.quality_model(spark, sample_dir)


@pytest.fixture(scope="module")
def clean_texts(sample) -> list[str]:
    docs, labels = sample
    return listed(
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND toxic = 0")
        .orderBy("doc_id"),
        "text",
    )


def test_sample_returns_distinct_labelled_texts_within_count_and_size_limits(
    cluttered, frame
):
    docs = cluttered(
        [
            *((i, f"text {i % 40:05}") for i in range(60)),
            (None, "no id"),
            (70, "x" * 999),
        ]
    )
    labels = frame(
        [*((i, i // 40, None) for i in range(1, 80)), (0, None, None), (None, 1, 1)],
        LABELS_SCHEMA,
    )
    texts, targets = sample_labelled_texts(
        docs, labels, ["quality", "toxic"], SampleLimit(100, 500), "doc_id", "text"
    )
    assert dict(zip(texts, targets[:, 0], strict=True)) == {
        b"text %05d" % i: i < 20 for i in range(40)
    }
    assert np.isnan(targets[:, 1]).all()
    assert (
        len(
            sample_labelled_texts(
                docs, labels, ["quality"], SampleLimit(100, 75), "doc_id", "text"
            )[0]
        )
        == 7
    )
    assert (
        len(
            sample_labelled_texts(
                docs, labels, ["quality"], SampleLimit(3, 500), "doc_id", "text"
            )[0]
        )
        <= 3
    )


def test_saved_models_score_unlabelled_corpus(
    spark, corpus, tmp_path, chain, line_model, clean_texts
):
    texts = [
        *clean_texts[:5],
        "You idiot, you worthless stupid moron.",
        "BUY!! NOW!! " * 40,
        "",
    ]
    unlabelled_dir = corpus(documents={"doc_id": range(8), "text": texts})
    encoded = [text.encode() for text in texts]
    chain.save(Folder(spark, f"{tmp_path}/chain"))
    line_model.save(Folder(spark, f"{tmp_path}/field"))
    toxicity_scores = listed(
        jobs.toxicity_scores(spark, unlabelled_dir, f"{tmp_path}/chain"), "toxic_score"
    )
    assert toxicity_scores == pytest.approx(
        chain.probabilities(encoded)[:, -1], rel=1e-12
    )
    quality_scores = listed(
        jobs.quality_scores(spark, unlabelled_dir, f"{tmp_path}/field"), "score"
    )
    assert quality_scores == pytest.approx(
        line_model.judge(pa.array(encoded))["quality_score"], rel=1e-12
    )


@pytest.mark.parametrize(
    "job, column, expected",
    [(jobs.toxicity_scores, "toxic_score", 0.0), (jobs.quality_scores, "score", 1.0)],
)
def test_first_run_saves_model_with_only_clean_examples(
    spark, corpus, tmp_path, job, column, expected
):
    corpus_dir = corpus(
        documents={"doc_id": [1], "text": ["Fine."]},
        labels={"doc_id": [1], "quality": [1], "toxic": [0]},
    )
    assert listed(job(spark, corpus_dir, f"{tmp_path}/model"), column) == [expected]
    assert (tmp_path / "model" / "model.json").exists()


class TestToxicity:
    def test_classifies_held_out_documents(self, sample, chain):
        docs, labels = sample
        scored_df = toxicity.score(
            docs.join(labels, "doc_id").filter(jobs.is_held_out()), chain
        )
        rows = listed(
            scored_df.select("toxic", "lang", F.col("toxicity")["toxic"] >= 0.5)
        )
        assert fmean(flagged for toxic, _, flagged in rows if not toxic) < 0.02
        # Check recall on English only: the sample has too few toxic examples to learn other languages' vocabulary.
        assert (
            fmean(flagged for toxic, lang, flagged in rows if toxic and lang == "en")
            > 0.85
        )

    def test_later_classifier_uses_earlier_predictions(self):
        rng = random.Random(1)
        texts = [
            f"{generate_prose(rng, 20)} {f'rude{i % 40}' * (i % 2)}".encode()
            for i in range(600)
        ]
        first_labels = np.arange(600) % 2.0
        second_labels = np.where(np.arange(600) < 20, first_labels, np.nan)
        classifiers = toxicity.fit_classifiers(
            toxicity.Terms.of(texts),
            np.column_stack([first_labels, second_labels]),
            folds=3,
        )
        assert classifiers[1].earlier_weights[0] > 1
        probabilities = toxicity.ClassifierChain(
            ("first", "second"), classifiers
        ).probabilities([b"ba rude39", b"ba ke"])
        assert (probabilities > 0.5).tolist() == [[True, True], [False, False]]

    def test_overfitted_earlier_classifier_gets_low_weight(self):
        rng = random.Random(2)
        terms = toxicity.Terms.of(
            [generate_prose(rng, 150).encode() for _ in range(400)]
        )
        random_labels = np.array([rng.random() < 0.3 for _ in range(400)], float)
        first, second = toxicity.fit_classifiers(
            terms, np.column_stack([random_labels, random_labels]), folds=4
        )
        assert (
            fmean(
                (first.probabilities(terms, np.empty((400, 0))) > 0.5) == random_labels
            )
            > 0.95
        )
        assert second.earlier_weights[0] < 1

    def test_handles_edge_case_rows(self, cluttered, chain, clean_texts):
        toxic_text = "You IDIOT, worthless moron, stupid scum!"
        long_text = f"{clean_texts[0] * 500} {toxic_text}"
        docs = cluttered(
            [
                (1, None),
                (2, ""),
                (None, toxic_text),
                (4, toxic_text),
                (4, toxic_text),
                (5, long_text),
            ]
        )
        scores = [
            dict(entries) for entries in listed(toxicity.score(docs, chain), "toxicity")
        ]
        assert [min(doc_scores.values()) > 0.5 for doc_scores in scores] == [
            False
        ] * 2 + [True] * 4
        non_toxic_df = toxicity.drop_toxic(docs, chain, ["toxic"])
        assert non_toxic_df.collect() == docs.collect()[:2]
        assert (
            toxicity.drop_toxic(docs, chain, ["toxic"], threshold=scores[0]["toxic"])
            .filter("doc_id = 1")
            .isEmpty()
        )
        assert toxicity.score(cluttered([]), chain).collect() == []

    def test_scores_are_zero_without_toxic_examples(self, cluttered, frame):
        docs = cluttered([(1, "idiot")])
        for labels in ([], [(1, 0, 0)]):
            model = toxicity.train(
                docs, frame(labels, LABELS_SCHEMA), ["quality", "toxic"]
            )
            assert listed(toxicity.score(docs, model), "toxicity") == [
                [("quality", 0.0), ("toxic", 0.0)]
            ]


class TestQuality:
    def test_forward_backward_matches_brute_force(self):
        rng = np.random.default_rng(1)
        offsets = np.array([0, 0, 1, 8, 8, 11, 11])
        features = rng.normal(size=(11, 3))
        crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
        marginals, log_partition = [], 0
        for start, end in pairwise(np.unique(offsets)):
            labellings = np.array(list(product((0, 1), repeat=end - start)))
            transition_scores = crf.transitions[
                labellings[:, :-1], labellings[:, 1:]
            ].sum(axis=1)
            weights = np.exp(
                labellings @ features[start:end] @ crf.weights + transition_scores
            )
            marginals += list(weights @ labellings / weights.sum())
            log_partition += np.log(weights.sum())
        assert crf.marginals(features, offsets) == pytest.approx(marginals)
        assert crf.forward_backward(features, offsets)[1] == pytest.approx(
            log_partition
        )

    def test_crf_outperforms_pointwise_baseline_on_noisy_features(self):
        rng = np.random.default_rng(2)
        labels = np.arange(4000) // 25 % 2
        offsets = np.arange(0, 4001, 100)
        features = np.column_stack(
            [labels - 0.5 + rng.normal(size=4000), np.ones(4000)]
        )
        predictions = (
            ChainCrf.fit(features, labels, offsets).marginals(features, offsets) > 0.5
        )
        assert (
            fmean(predictions == labels)
            > 0.88
            > 0.75
            > fmean((features[:, 0] > 0) == labels)
        )

    def test_job_predicts_held_out_labels(self, spark, sample_dir, sample):
        rows = (
            jobs.quality_scores(spark, sample_dir)
            .join(sample[1], "doc_id", "left")
            .collect()
        )
        assert len(rows) == 1000
        for row in rows:
            assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for label in (0, 1):
            assert (
                fmean(
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                )
                > 0.95
            )

    def test_score_is_length_weighted_mean_of_line_scores(
        self, cluttered, line_model, clean_texts
    ):
        clean_lines = [
            line
            for text in clean_texts[:20]
            for line in text.split("\n")
            if 200 < len(line) < 400
        ][:4]
        lines = [
            *clean_lines,
            "",
            *(f"BUY!! NOW!! ONLY!! {price}$$$ " * 12 for price in range(3)),
        ]
        ((score, line_scores),) = listed(
            quality.score(cluttered([(1, "\n".join(lines))]), line_model), *OUTPUTS
        )
        assert line_scores[0] > 0.9 and line_scores[4] is None and line_scores[-1] < 0.1
        byte_lengths = [len(line.encode()) for line in lines]
        assert score == pytest.approx(
            fmean([line_score or 0 for line_score in line_scores], byte_lengths)
        )

    def test_handles_edge_case_rows(self, cluttered, line_model, clean_texts):
        clean_rows = [
            (None, clean_texts[0]),
            (5, clean_texts[1]),
            (5, clean_texts[1]),
            (6, "\n".join(clean_texts)),
        ]
        docs = cluttered(
            [
                (1, None),
                (2, ""),
                (3, " \n\t\n"),
                (4, "spam spam spam spam spam spam\n" * 30_000),
                *clean_rows,
            ]
        )
        assert listed(quality.score(docs, line_model), "quality_score")[:3] == [0, 0, 0]
        assert (
            quality.drop_low_quality(docs, line_model, 0.7).collect()
            == docs.collect()[4:]
        )
        assert quality.drop_low_quality(docs.limit(3), line_model, 0.0).count() == 3
        assert quality.score(cluttered([]), line_model).collect() == []

    def test_score_is_one_without_low_quality_examples(self, cluttered, frame):
        docs = cluttered([(1, "anything")])
        assert listed(
            quality.score(docs, quality.train(docs, frame([], LABELS_SCHEMA))),
            "quality_score",
        ) == [1]

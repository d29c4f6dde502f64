"""Test the text CNN against a reference convolution, numerical gradients and held-out data. Insults are synthetic."""

from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm import text_cnn
from pulseloom.llm.text_cnn import TextCnn, TrainingConfig
from pulseloom.llm.toxicity import (
    DEFAULT_THRESHOLD,
    apply_network,
    calibrate_thresholds,
    score_toxicity,
)
from tests.building import collect_sorted_rows
from tests.llm.texts import documents, labels, generate_text, words

INSULTS = {
    "en": ["grobble", "snarf"],
    "fr": ["flûtard", "crapouille"],
    None: ["wazzock"],
}


def generate_labeled_texts(n_texts):
    """Yield (doc_id, text, lang, label) rows with an insult in every fifth text."""
    rng = Random(1)
    for doc_id in range(n_texts):
        tokens = words(rng, rng.randint(10, 120))
        lang = rng.choice(list(INSULTS))
        label = int(doc_id % 5 == 0)
        if label:
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS[lang]))
        yield doc_id, " ".join(tokens), lang, label


@pytest.fixture(scope="module")
def network():
    _, texts, _, targets = zip(*generate_labeled_texts(60), strict=True)
    return TextCnn.fit(
        pa.table({"text": texts, "label": targets}),
        TrainingConfig(min_steps=3, epochs=0),
    )


def reference_cnn_score(network, text):
    indices, _ = network._encode(pa.array([text or ""]))
    embedded = network.embeddings[indices].sum(axis=1)
    conv_outputs = [
        network.filters @ embedded[i : i + 3].ravel() + network.biases
        for i in range(len(indices) - 2)
    ]
    return 1 / (
        1
        + np.exp(
            -np.maximum(np.max(conv_outputs, axis=0), 0) @ network.head[:-1]
            - network.head[-1]
        )
    )


def test_chunked_scoring_matches_per_text_convolution(network, monkeypatch):
    texts = ["", "snarf", *(text for _, text, *_ in generate_labeled_texts(12))]
    expected = [reference_cnn_score(network, text) for text in texts]
    monkeypatch.setattr(text_cnn, "_SPAN_WORDS", 7)
    assert network.score(pa.array(texts)) == pytest.approx(expected, abs=1e-5)


def test_spark_scores_match_reference_convolution(spark):
    labeled_rows = [*generate_labeled_texts(80), (80, None, None, 0)]
    docs_df = documents(spark, [row[:3] for row in labeled_rows])
    labels_df = labels(spark, [row[::3] for row in labeled_rows[:60]])
    with patch(
        "pulseloom.llm.toxicity.apply_network", side_effect=apply_network
    ) as apply_spy:
        scores = [
            score
            for _, score in collect_sorted_rows(
                score_toxicity(docs_df, labels_df), "doc_id", "score"
            )
        ]
    assert scores == pytest.approx(
        [
            reference_cnn_score(apply_spy.call_args.args[1], row[1])
            for row in labeled_rows
        ],
        abs=1e-5,
    )


def test_gradients_match_finite_differences(network):
    _, texts, _, targets = zip(*generate_labeled_texts(6), strict=True)
    texts = pa.array(texts)
    targets = np.array(targets)
    indices, offsets = network._encode(texts)
    dense_grads, sparse_indices, sparse_grads = network.gradients(
        np.split(indices, offsets[1:-1]), targets
    )
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(
        embedding_grads,
        sparse_indices[sparse_indices > 0],
        sparse_grads[sparse_indices > 0],
    )

    for name, gradient in zip(
        ["filters", "biases", "head", "embeddings"],
        [*dense_grads, embedding_grads],
        strict=True,
    ):
        losses = []
        for step in (1e-4, -1e-4):
            scores = network._replace(
                **{name: getattr(network, name) + step * gradient}
            ).score(texts)
            losses.append(-np.log(np.where(targets, scores, 1 - scores)).sum())
        assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(
            (gradient**2).sum(), rel=0.05
        ), name


def test_capped_embedding_table_keeps_predictive_words():
    _, texts, _, targets = zip(*generate_labeled_texts(800), strict=True)
    model = TextCnn.fit(
        pa.table({"text": texts[:600], "label": targets[:600]}),
        TrainingConfig(max_embeddings=50),
    )
    assert len(model.embeddings) == 50
    assert (
        np.mean(
            (model.score(pa.array(texts[600:])) >= DEFAULT_THRESHOLD) == targets[600:]
        )
        >= 0.99
    )


def test_classifies_held_out_texts_and_scores_edge_cases(spark):
    labeled_rows = list(generate_labeled_texts(1500))
    long_text = generate_text(Random(2), 300_000)
    edge_cases = [
        (None, labeled_rows[0][1], "xx"),
        (2000, None),
        (2001, ""),
        (2001, ""),
        (2002, long_text),
        (2003, f"{long_text} (SNARF!)"),
    ]
    docs_df = documents(spark, [*(row[:3] for row in labeled_rows), *edge_cases])
    labels_df = labels(
        spark,
        [
            *((row[0], row[3]) for row in labeled_rows[:1000]),
            (None, 1),
            (1001, None),
            (0, 1),
        ],
    )

    scored = collect_sorted_rows(
        score_toxicity(docs_df, labels_df), "doc_id", "score", "threshold", "flagged"
    )
    scores = {doc_id: score for doc_id, score, *_ in scored}
    assert len(scored) == 1506 and all(
        flagged == (score >= threshold) for _, score, threshold, flagged in scored
    )
    assert (
        np.mean(
            [
                (scores[row[0]] >= DEFAULT_THRESHOLD) == row[3]
                for row in labeled_rows[1000:]
            ]
        )
        >= 0.99
    )
    assert scored[0][1:3] == (pytest.approx(scores[0]), DEFAULT_THRESHOLD)
    assert scores[2000] == scores[2001] < DEFAULT_THRESHOLD
    assert scores[2003] > max(scores[2002], DEFAULT_THRESHOLD)


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"shy": (0.02, 0.125), "loud": (0.605, 0.9), None: (0.1, 1.0)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
        for _ in range(5)
    ]
    scores_df = spark.createDataFrame(
        [*rows, ("rare", 0.5, 1), ("rare", 0.4, 0)],
        "lang string, score double, label int",
    )
    assert collect_sorted_rows(calibrate_thresholds(scores_df)) == [
        (None, 0.3, 1),
        ("loud", 0.61, 1),
        ("shy", 0.12, 1),
    ]


def test_handles_empty_labels_or_documents(spark):
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "a")]), labels(spark, [])), "score"
    ) == [(0.5,)]
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)])).count() == 0

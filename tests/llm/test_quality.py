"""Tests for k-NN quality scoring against brute force and on held-out texts. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from pulseloom.llm.labelled import SampleLimits, sample_labelled
from pulseloom.llm.quality import (
    drop_low_quality,
    compute_latent_vectors,
    score_quality,
    compute_term_weights,
    predict_knn_scores,
)
from tests.building import collect_sorted_rows
from tests.llm.texts import (
    documents,
    generate_quality_labeled_texts,
    labels,
    generate_text,
)


def test_knn_scores_match_brute_force_including_ties():
    rng = np.random.default_rng(1)
    train_vectors, query_vectors = (
        compute_latent_vectors(rng.integers(-1, 2, (n, 4)), np.eye(4))
        for n in (60, 300)
    )
    train_labels = rng.integers(0, 2, 60)
    expected = []
    for vector in query_vectors.astype(int):
        similarities = train_vectors.astype(int) @ vector
        is_neighbor = (similarities >= sorted(similarities)[-3]) & (similarities > 0)
        expected.append(
            np.average(train_labels[is_neighbor], weights=similarities[is_neighbor])
            if is_neighbor.any()
            else train_labels.mean()
        )
    assert predict_knn_scores(
        query_vectors, train_vectors, train_labels, 3
    ) == pytest.approx(expected)


def test_spark_scores_match_numpy_svd_reference(spark):
    _, texts, _ = zip(*generate_quality_labeled_texts(150), strict=True)
    train_labels = np.random.default_rng(2).integers(0, 2, 100)
    weights = compute_term_weights(pa.array(texts)).astype(float)
    labels_df = labels(spark, enumerate(train_labels.tolist()))
    latent = compute_latent_vectors(
        weights, np.linalg.svd(weights[:100], full_matrices=False)[2][:64].T
    ).astype(int)
    scores = dict(
        collect_sorted_rows(
            score_quality(documents(spark, enumerate(texts)), labels_df)
        )
    )
    expected = {}
    for doc_id, similarities in enumerate(latent @ latent[:100].T):
        sixth, fifth = sorted(similarities)[-6:-4]
        # Skip near-ties, where rounding a single coordinate can change the k-th nearest neighbor.
        if fifth - sixth > 1e-5 * fifth:
            expected[doc_id] = np.average(
                train_labels[similarities >= fifth],
                weights=similarities[similarities >= fifth],
            )
    assert len(expected) > 120 and {
        doc_id: scores[doc_id] for doc_id in expected
    } == pytest.approx(expected, abs=1e-3)


def test_classifies_held_out_texts_and_scores_edge_case_rows(spark):
    labeled_rows = list(generate_quality_labeled_texts(400))
    high_quality_prefix = generate_text(Random(2), 300)
    edge_cases = [
        (None, labeled_rows[1][1]),
        (500, None),
        (501, ""),
        (501, ""),
        (502, high_quality_prefix + " la" * 500_000),
    ]
    docs_df = documents(spark, [*(row[:2] for row in labeled_rows), *edge_cases])
    labels_df = labels(
        spark,
        [
            *((doc_id, label) for doc_id, _, label in labeled_rows[:200]),
            (1, 1),
            (None, 0),
            (203, None),
        ],
    )

    scored_rows = collect_sorted_rows(score_quality(docs_df, labels_df))
    scores = dict(scored_rows)
    assert len(scored_rows) == 405 and all(0 <= score <= 1 for score in scores.values())
    assert [int(scores[doc_id] >= 0.3) for doc_id, _, _ in labeled_rows[200:]] == [
        label for *_, label in labeled_rows[200:]
    ]
    assert (
        scores[None] == scores[1] and scores[500] == scores[501] and scores[502] < 0.3
    )

    filtered_df = drop_low_quality(docs_df.repartition(5), labels_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id", "score") == [
        (doc_id, "clash") for doc_id, score in scored_rows if score >= 0.3
    ]


def test_handles_empty_labels_or_documents(spark):
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a")]), labels(spark, []))
    ) == [(1, 0.5)]
    assert score_quality(documents(spark, []), labels(spark, [(1, 1)])).count() == 0


@pytest.mark.parametrize(
    ("bound", "n_rows"), [(SampleLimits(7, 1000), 7), (SampleLimits(100, 45), 4)]
)
def test_sample_respects_row_and_byte_limits(spark, bound, n_rows):
    docs_df = documents(
        spark, [*[(n, "ten bytes!") for n in range(50)] * 2, (50, "x" * 2000)]
    )
    sample = collect_sorted_rows(
        sample_labelled(docs_df, labels(spark, [(n, n % 2) for n in range(51)]), bound)
    )
    assert len(set(sample)) == len(sample) == n_rows

"""Tests for the three-phase top-k search against brute-force pairwise scoring."""

import math
from operator import mul
from random import Random

import pytest
from pyspark.sql import functions as F

from pulseloom.llm.top_k import TilingConfig, quantise, search_top_k
from tests.building import collect_sorted_rows
from tests.llm.texts import with_conflicting_columns


def vectors(spark, rows):
    return quantise(
        with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        )
    )


def brute_force_top_k(rows, k, query_stride):
    matches = []
    for query_id, query in rows:
        scored = [
            (-sum(map(mul, map(int, query), map(int, vector))), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        if query_id % query_stride == 0:
            matches += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
            ]
    return matches


@pytest.mark.parametrize(
    "tiling",
    [
        TilingConfig(),
        TilingConfig(n_slices=3, list_depth=1, block_queries=40, block_rows=150),
    ],
)
def test_results_are_exact_with_negative_scores_ties_and_duplicates(spark, tiling):
    rng = Random(1)
    generators = [
        lambda: [rng.gauss(0, 0.3) for _ in range(7)],
        lambda: [rng.choice([-1.0, 0.0, 1.0]) for _ in range(7)],
        lambda: [rng.choice([0.0, 0.5])] * 7,
    ]
    df = vectors(spark, [(n, rng.choice(generators)()) for n in range(600)])
    result_df = search_top_k(df.filter(F.col("vec_id") % 5 == 0), df, 4, tiling)
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        collect_sorted_rows(df), 4, 5
    )


def test_results_are_exact_when_queries_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("pulseloom.llm.top_k.MAX_BROADCAST_BYTES", 4000)
    rng = Random(2)
    df = vectors(
        spark, [(n, [rng.gauss(0, 0.3) for _ in range(4)]) for n in range(150)]
    )
    assert collect_sorted_rows(search_top_k(df, df, 3)) == brute_force_top_k(
        collect_sorted_rows(df), 3, 1
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (6, []),
        (7, [-0.001]),
        (8, [4000001.0, 0.004, 3.0]),
        (9, [4000003.0, 0.004]),
        (9, [4000003.0, 0.004]),
    ]
    df = vectors(spark, invalid_rows + valid_rows)
    assert collect_sorted_rows(df)[:2] == [(6, []), (7, [-1])]
    assert collect_sorted_rows(search_top_k(df, df, 5)) == brute_force_top_k(
        collect_sorted_rows(df.distinct()), 5, 1
    )


@pytest.mark.parametrize(
    ("given", "k"),
    [
        ([(0, [1.0, 0.0]), (1, [1e7, 0.0]), (2, [0.5, 0.0]), (50, [0.0, 9e6])], 3),
        (
            [
                (0, [1.0, 1.0]),
                (1, [1e30, -1e30]),
                (2, [-1e30, 0.0]),
                (3, [0.0, 1.0, 3e38]),
                (50, [2.0, 2.0]),
            ],
            3,
        ),
    ],
)
def test_supports_large_magnitude_vectors_when_top_k_scores_fit_int64(spark, given, k):
    df = vectors(spark, given)
    matches = collect_sorted_rows(search_top_k(df.filter("vec_id % 50 = 0"), df, k))
    assert (
        matches == brute_force_top_k(collect_sorted_rows(df), k, 50)
        and len(matches) == 6
    )


@pytest.mark.parametrize("huge", [1e30, -1e30])
def test_raises_when_top_k_score_overflows_int64(spark, huge):
    df = vectors(spark, [(0, [1.0]), (1, [huge])])
    with pytest.raises(Exception, match="the score of 1 for query 0 doesn't fit"):
        search_top_k(df.filter("vec_id = 0"), df, 1).collect()


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, given):
    df = vectors(spark, given)
    assert search_top_k(df, df, 5).count() == 0

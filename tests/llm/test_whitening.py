"""Test whitening based on the polarization identity against a directly computed covariance matrix."""

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from pulseloom.llm import queries
from pulseloom.llm.whitening import (
    QuantizationGrid,
    WhiteningModel,
    apply_whitening,
    fit_whitening,
    compute_principal_axes,
    pairwise_sums_of_squares,
    whiten_embeddings,
)
from tests.building import collect_sorted_rows
from tests.llm.texts import with_conflicting_columns


def embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def reference_whitening(vectors, n_components):
    """Return the distinct quantized vector count, deviations, whitened vectors and explained variance ratios."""
    quantized = [
        tuple(math.floor(64 * value) + 1_000_000 for value in vector)
        for vector in vectors
    ]
    distinct = np.array(sorted(set(quantized)), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = ((n * distinct - sums).T @ (n * distinct - sums) / n**3).astype(float)
    variances, axes = (
        array[..., ::-1][..., :n_components] for array in np.linalg.eigh(covariance)
    )
    scaled = n * np.array(quantized, object) - sums
    whitened = (scaled / n).astype(float) @ axes / np.sqrt(variances)
    return n, (scaled**2).sum(axis=1).tolist(), whitened, variances / covariance.trace()


def assert_close_up_to_sign(actual, expected):
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-8
    )


def test_query_matches_reference_on_full_table(spark, data_root):
    table = pq.read_table(data_root / "sf0.01" / "embeddings.parquet").sort_by("vec_id")
    n, deviations, whitened, explained = reference_whitening(
        table["embedding"].to_pylist(), 16
    )
    actual = (
        queries.whitened_embeddings(spark, str(data_root / "sf0.01"))
        .orderBy("vec_id", "component")
        .toPandas()
    )
    assert actual["component"].tolist() == [*range(1, 17)] * table.num_rows
    assert set(actual["n"]) == {n} and actual["deviation"][::16].tolist() == deviations
    assert_close_up_to_sign(actual["whitened"].to_numpy().reshape(-1, 16), whitened)
    np.testing.assert_allclose(actual["explained"], np.tile(explained, table.num_rows))
    assert (
        actual["identity_error"].nunique() == 1 and actual["identity_error"][0] < 1e-12
    )


@pytest.mark.parametrize(("mean", "spread"), [(0, 1), (1e13, 1), (0, 1e9)])
def test_preserves_precision_with_large_mean_large_variance_and_duplicates(
    spark, mean, spread
):
    rng = np.random.default_rng(1)
    vectors = (
        mean + spread * rng.normal(size=(60, 5)) @ rng.normal(size=(5, 5))
    ).tolist()
    vectors += [vectors[0]] * 30
    n, deviations, whitened, explained = reference_whitening(vectors, 3)
    actual = (
        whiten_embeddings(embeddings(spark, list(enumerate(vectors))), 3)
        .orderBy("vec_id")
        .collect()
    )
    assert [(row.n, row.deviation) for row in actual] == [
        (n, value if value < 2**63 else None) for value in deviations
    ]
    assert_close_up_to_sign(np.array([row.whitened for row in actual]), whitened)
    np.testing.assert_allclose(actual[0].explained, explained)
    assert actual[0].identity_error < 1e-10


@pytest.mark.parametrize(
    "spectrum",
    [(10**24, 3 * 10**12, 7, 2), (10**18, 5, 0, 0), (9, 4, 1, 0), (0, 0, 0, 0)],
)
def test_small_eigenvalues_are_accurate_for_ill_conditioned_matrices(spectrum):
    # The columns are orthogonal, each with a squared norm of 30.
    basis = np.array(
        [[1, 2, 3, 4], [-2, 1, -4, 3], [-3, 4, 1, -2], [-4, -3, 2, 1]], object
    )
    variances, axes = compute_principal_axes(
        basis * np.array(spectrum, object) @ basis.T, 30, 4
    )
    np.testing.assert_allclose(variances, np.array(spectrum, float), rtol=1e-6)
    rank = np.count_nonzero(variances)
    cosines = np.abs(axes.T @ basis.astype(float) / math.sqrt(30))[:rank]
    np.testing.assert_allclose(cosines, np.eye(4)[:rank], atol=1e-6)


@pytest.mark.parametrize("n_bits", [3, 21, 22, 26, 27, 61])
def test_sums_of_squares_are_exact_at_dtype_boundaries(n_bits):
    matrix = (1 << n_bits) - np.random.default_rng(n_bits).integers(1, 9, size=(512, 4))
    columns = list(matrix.astype(object).T)
    expected = [
        (column**2).sum() for column in [*columns, *map(sum, combinations(columns, 2))]
    ]
    assert pairwise_sums_of_squares(matrix).tolist() == expected


def test_partition_sums_exceeding_int64_do_not_overflow(spark):
    magnitude = 4_000_001
    alternating_df = spark.range(0, 800_000, numPartitions=1).selectExpr(
        f"array((id % 2 * 2 - 1) * {magnitude}) AS vector"
    )
    assert fit_whitening(alternating_df, 1).variances.tolist() == [magnitude**2]


def test_fits_high_dimensional_embeddings(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 384)) * np.geomspace(9, 1, 384)
    model = fit_whitening(
        QuantizationGrid()
        .place(embeddings(spark, list(enumerate(vectors.tolist()))))
        .coalesce(1),
        16,
    )
    variances, axes = np.linalg.eigh(np.cov(np.floor(64 * vectors).T, bias=True))
    np.testing.assert_allclose(model.variances, variances[:-17:-1])
    assert_close_up_to_sign(model.axes, axes[:, :-17:-1])


def test_whitened_covariance_is_identity_with_extreme_outlier(spark):
    vectors = np.random.default_rng(2).normal(size=(200, 20))
    vectors[0] *= 1e9
    actual = whiten_embeddings(
        embeddings(spark, list(enumerate(vectors.tolist())))
    ).collect()
    whitened = np.array([row.whitened for row in actual], float)
    np.testing.assert_allclose(np.cov(whitened.T, bias=True), np.eye(16), atol=1e-6)
    assert actual[0].identity_error < 1e-6


def test_restored_model_accepts_shorter_vectors_and_rejects_longer_ones(spark):
    train_df = QuantizationGrid().place(
        embeddings(spark, [(1, [1.0, 0.0]), (2, [0.5, 2.0]), (3, [-1.0, 0.25])])
    )
    model = fit_whitening(train_df, 2)
    restored = WhiteningModel.from_json(model.to_json())
    shorter_df, longer_df = (
        QuantizationGrid().place(embeddings(spark, [(1, vector)]), restored.width)
        for vector in ([1.0], [1.0] * 3)
    )
    assert restored.to_json() == model.to_json()
    _, deviation, whitened = collect_sorted_rows(apply_whitening(train_df, model))[0]
    assert collect_sorted_rows(apply_whitening(shorter_df, restored)) == [
        (1, deviation, pytest.approx(whitened))
    ]
    with pytest.raises(Exception, match="vectors of 2 dimensions"):
        apply_whitening(longer_df, restored).collect()


def test_edge_case_vectors_match_hand_computed_results(spark):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 0.0]),
        (4, [0.0, -math.inf]),
        (8, [math.inf]),
    ]
    valid_rows = [
        (5, []),
        (6, [0.01, 0.0]),
        (7, [1 / 32]),
        (7, [1 / 32]),
        (None, [0.0]),
    ]
    low, high = ((4, [sign, None], 2, [1.0, 0.0], 0.0) for sign in (-1.0, 1.0))
    actual_df = whiten_embeddings(embeddings(spark, invalid_rows + valid_rows))
    assert collect_sorted_rows(actual_df) == [
        (None, *low),
        (5, *low),
        (6, *low),
        (7, *high),
        (7, *high),
    ]


def test_handles_empty_and_zero_variance_input(spark):
    assert whiten_embeddings(embeddings(spark, [])).count() == 0
    assert collect_sorted_rows(whiten_embeddings(embeddings(spark, [(1, [])]))) == [
        (1, 0, [], 1, [], 0.0)
    ]
    assert collect_sorted_rows(whiten_embeddings(embeddings(spark, [(1, [3.0])]))) == [
        (1, 0, [None], 1, [0.0], 0.0)
    ]


def test_raises_on_value_outside_quantization_range(spark):
    with pytest.raises(Exception, match="too large for the grid"):
        whiten_embeddings(embeddings(spark, [(1, [1e30])]))

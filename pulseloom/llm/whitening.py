"""PCA whitening of embeddings, using a covariance matrix that is exact until the final division.

Values are quantized to integers, and only sums of squares are aggregated: one per centred dimension and one per
pairwise sum. The polarisation identity, 2 Cov(a, b) = Var(a + b) - Var(a) - Var(b), recovers the covariances.
In floating point this would suffer catastrophic cancellation. In integers it is exact, so results are independent
of partitioning. The driver collects one value per pair of dimensions, regardless of the number of vectors.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pulseloom.llm.arrays import matrix_to_list_array
from pulseloom.llm.corpus import select_finite_embeddings
from pulseloom.runtime import materialize

_EXACT_DECIMAL_TYPE = pa.decimal128(38, 0)
_ENTRIES_PER_BATCH = 1 << 16
_STRIP_SIZE = 64

# Each batch produces one sum per pair of dimensions, so wide batches need this many rows to amortize that cost.
_MIN_BATCH_ROWS = 256

# Doubles represent all integers up to this bound exactly, and multiply much faster than integer types.
_MAX_EXACT_DOUBLE_INT = 1 << 53

# The rounding error of ``eigh`` scales with the largest eigenvalue; those above this ratio have nine accurate digits.
_MIN_EIGENVALUE_RATIO = 1e-7
_AXIS_BITS = 62

# Maps a batch of vectors to its contribution to an array of totals.
Summand = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value c to the integer floor(scale * c) + offset."""

    scale: int = 64
    offset: int = 1_000_000

    def place(self, embeddings: DataFrame, n_dims: int | None = None) -> DataFrame:
        """Return ``vec_id`` and the quantized ``vector`` for each finite embedding.

        Embeddings are first zero-padded to ``n_dims``, which defaults to the longest embedding's length.
        A value that overflows 64 bits raises an error.
        """
        finite_df = select_finite_embeddings(embeddings)
        if n_dims is None:
            n_dims = finite_df.agg(F.max(F.size("embedding"))).first()[0] or 0
        padded = F.concat(
            "embedding", F.array_repeat(F.lit(0.0), n_dims - F.size("embedding"))
        )
        vector = F.transform(
            padded, lambda x: _checked_floor(x * self.scale) + self.offset
        )
        return finite_df.select("vec_id", vector.alias("vector"))


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    n, sums: the number of distinct vectors and their exact per-dimension sums.
    axes, variances: unit eigenvectors as columns, and their eigenvalues in descending order (0 for no variance).
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def to_json(self) -> str:
        """Serialize the model to JSON. The round trip through ``from_json`` is lossless."""
        return json.dumps(vars(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Self:
        state = json.loads(text)
        sums = np.array(state["sums"], object)
        variances = np.array(state["variances"], np.float64)
        axes = np.reshape(state["axes"], (len(sums), len(variances)))
        return cls(state["n"], sums, axes, variances, state["total_variance"])

    def whiten(self, matrix: np.ndarray) -> np.ndarray:
        """Centre the vectors, project them onto the axes with nonzero variance and scale to unit variance."""
        shifted, remainders = _centre(matrix, self.sums, self.n)
        has_variance = self.variances > 0
        centred = shifted.astype(np.float64) - (remainders / self.n).astype(np.float64)
        return (
            centred @ self.axes[:, has_variance] / np.sqrt(self.variances[has_variance])
        )

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Return each vector's exact sum of (n * x - sums) ** 2, or null if it overflows int64."""
        shifted, remainders = _centre(matrix, self.sums, self.n)
        dtype = _exact_dtype_for(
            len(remainders) * (self.n * (_max_abs(shifted) + 1)) ** 2
        )
        squared_norms = (
            (shifted.astype(dtype) * self.n - remainders.astype(dtype)) ** 2
        ).sum(axis=1)
        fits_int64 = squared_norms <= np.iinfo(np.int64).max
        return pa.array(
            np.where(fits_int64, squared_norms, 0).astype(np.int64), mask=~fits_int64
        )


def whiten_embeddings(
    embeddings: DataFrame,
    n_components: int = 16,
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Fit a whitening model on the deduplicated vectors and apply it to every row.

    Returns the columns of ``apply_whitening`` plus ``n``, the ``explained`` variance ratio of each
    component, and the model's ``identity_error``.

    Vectors that are null or contain a null, NaN or infinity are dropped. Duplicate rows and rows with a null id
    are kept, and shorter vectors are zero-padded. The number of components is capped at the number of dimensions.
    Tied eigenvalues get arbitrary orthogonal axes. Other columns are ignored, and empty input returns no rows.
    """
    vectors = grid.place(embeddings)
    distinct_vectors = materialize(vectors.select("vector").distinct())
    model = fit_whitening(distinct_vectors, n_components)
    explained_variance_ratio = model.variances / (model.total_variance or 1)
    return apply_whitening(vectors, model).withColumns(
        {
            "n": F.lit(model.n).cast("long"),
            "explained": F.lit(explained_variance_ratio.tolist()).cast("array<double>"),
            "identity_error": F.lit(identity_error(distinct_vectors, model)),
        }
    )


def fit_whitening(vectors: DataFrame, n_components: int) -> WhiteningModel:
    """Fit the top principal axes of quantized vectors, making each axis's largest-magnitude entry positive."""
    n, n_dims = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n_dims:
        return WhiteningModel(
            n, np.zeros(0, object), np.zeros((0, 0)), np.zeros(0), 0.0
        )

    def sum_columns(matrix: np.ndarray) -> np.ndarray:
        return matrix.astype(_exact_dtype_for(len(matrix) * _max_abs(matrix))).sum(
            axis=0
        )

    sums = _sum_over_batches(vectors, n_dims, sum_columns, _EXACT_DECIMAL_TYPE)
    numerators, denominator = _compute_exact_covariance(vectors, n, sums)
    variances, axes = compute_principal_axes(
        numerators, denominator, min(n_components, n_dims)
    )
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    return WhiteningModel(
        n, sums, axes * signs, variances, numerators.trace() / denominator
    )


def compute_principal_axes(
    numerators: np.ndarray, denominator: int, n_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (descending) and unit eigenvectors (as columns) of an exact rational covariance matrix.

    A single outlier can make the top eigenvalue so large that its rounding error dominates the others. The exact
    matrix is therefore deflated by the axes that ``eigh`` resolves, and the residual is solved again. Eigenvalues
    below the rounding error of those axes are treated as zero and get zero vectors.
    """
    variances = np.zeros(n_axes)
    axes = np.zeros((len(numerators), n_axes))
    n_resolved = 0
    noise_floor = 0.0
    original_covariance = (numerators, denominator)
    while True:
        eigvals, eigvecs = (
            array[..., ::-1]
            for array in np.linalg.eigh((numerators / denominator).astype(np.float64))
        )
        n_new = np.count_nonzero(
            eigvals[: n_axes - n_resolved]
            > max(noise_floor, eigvals[0] * _MIN_EIGENVALUE_RATIO)
        )
        new_slice = slice(n_resolved, n_resolved + n_new)
        axes[:, new_slice] = _decorrelate_axes(
            eigvecs[:, :n_new],
            axes[:, :n_resolved],
            variances[:n_resolved],
            *original_covariance,
        )
        variances[new_slice], n_resolved = eigvals[:n_new], new_slice.stop
        if n_resolved == n_axes or not n_new:
            return variances, axes
        noise_floor += (
            len(eigvals) * np.finfo(np.float64).eps * eigvals[0]
        ) ** 2 / eigvals[n_new - 1]
        numerators, denominator = _deflate_matrix(
            axes[:, new_slice], numerators, denominator
        )


def _decorrelate_axes(
    new_axes: np.ndarray,
    resolved_axes: np.ndarray,
    variances: np.ndarray,
    numerators: np.ndarray,
    denominator: int,
) -> np.ndarray:
    """Decorrelate the new axes from the resolved axes, using their exact cross-covariance.

    The resolved axes' large variances would otherwise amplify even a tiny misalignment.
    """
    cross_covariance = (
        _to_fixed_point(resolved_axes).T
        @ numerators
        @ _to_fixed_point(new_axes)
        / (denominator << 2 * _AXIS_BITS)
    )
    return new_axes - resolved_axes @ (
        cross_covariance.astype(np.float64) / variances[:, None]
    )


def _to_fixed_point(axes: np.ndarray) -> np.ndarray:
    return np.ldexp(axes, _AXIS_BITS).astype(np.int64).astype(object)


def _deflate_matrix(
    axes: np.ndarray, numerators: np.ndarray, denominator: int
) -> tuple[np.ndarray, int]:
    """Project the given axes out of a symmetric rational matrix, using integer arithmetic."""
    fixed_axes = _to_fixed_point(axes)
    scale = 1 << 2 * _AXIS_BITS
    left_deflated = scale * numerators - fixed_axes @ (fixed_axes.T @ numerators)
    return (
        scale * left_deflated - (left_deflated @ fixed_axes) @ fixed_axes.T,
        denominator * scale**2,
    )


def apply_whitening(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, ``deviation`` and the ``whitened`` array, with null elements for zero-variance axes.

    New vectors must be quantized with the training grid and padded to ``model.width``. Longer ones raise an error.
    """
    broadcast_model = vectors.sparkSession.sparkContext.broadcast(model)

    def whiten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _iter_matrix_batches(batches, broadcast_model.value.width):
            columns = [
                batch["vec_id"],
                broadcast_model.value.deviations(matrix),
                matrix_to_list_array(broadcast_model.value.whiten(matrix)),
            ]
            yield pa.record_batch(columns, ["vec_id", "deviation", "whitened"])

    null_padding = F.array_repeat(
        F.lit(None).cast("double"), int((model.variances == 0).sum())
    )
    whitened_df = vectors.mapInArrow(
        whiten_batches, "vec_id long, deviation long, whitened array<double>"
    )
    return whitened_df.withColumn("whitened", F.concat("whitened", null_padding))


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix."""
    if not (n_axes := np.count_nonzero(model.variances)):
        return 0.0

    def sum_whitened(summand: Summand) -> np.ndarray:
        return _sum_over_batches(
            vectors,
            model.width,
            lambda matrix: summand(model.whiten(matrix)),
            pa.float64(),
        ).astype(float)

    *sums, n = sum_whitened(
        lambda whitened: np.append(whitened.sum(axis=0), len(whitened))
    )
    mean = np.array(sums) / n
    covariance = (
        sum_whitened(lambda whitened: ((whitened - mean).T @ (whitened - mean)).ravel())
        / n
    )
    return float(np.abs(covariance - np.eye(n_axes).ravel()).max())


def _compute_exact_covariance(
    vectors: DataFrame, n: int, sums: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the covariance matrix as integer numerators and a common denominator."""
    n_dims = len(sums)
    i, j = np.triu_indices(n_dims, 1)

    def sum_squares(matrix: np.ndarray) -> np.ndarray:
        return pairwise_sums_of_squares(_centre(matrix, sums, n)[0])

    # The sums of squares are centred on the floor of the mean. Correct exactly for its fractional part.
    remainders = sums % n
    scaled_variances = (
        n * _sum_over_batches(vectors, n_dims, sum_squares, _EXACT_DECIMAL_TYPE)
        - np.append(remainders, remainders[i] + remainders[j]) ** 2
    )
    dim_variances = scaled_variances[:n_dims]
    pair_variances = scaled_variances[n_dims:]
    numerators = np.diag(2 * dim_variances)
    numerators[i, j] = numerators[j, i] = (
        pair_variances - dim_variances[i] - dim_variances[j]
    )
    return numerators, 2 * n * n


def pairwise_sums_of_squares(matrix: np.ndarray) -> np.ndarray:
    """Return the exact sum of squares of each integer column, then of column i + column j for all i < j."""
    bound = len(matrix) * (2 * _max_abs(matrix)) ** 2
    columns = matrix.T.astype(
        np.float64 if bound <= _MAX_EXACT_DOUBLE_INT else _exact_dtype_for(bound),
        order="C",
    )
    columns_per_chunk = _ENTRIES_PER_BATCH // len(matrix) + 1
    pair_sums = (
        column + columns[start : start + columns_per_chunk]
        for i, column in enumerate(columns)
        for start in range(i + 1, len(columns), columns_per_chunk)
    )
    return np.concatenate(
        [np.vecdot(chunk, chunk) for chunk in chain([columns], pair_sums)]
    ).astype(_exact_dtype_for(bound))


def _sum_over_batches(
    vectors: DataFrame, n_dims: int, summand: Summand, sum_type: pa.DataType
) -> np.ndarray:
    """Sum ``summand`` elementwise over all batches, as Python numbers. Tasks emit their partial sums in chunks."""
    schema = pa.schema({"first": pa.int64(), "strip": pa.list_(sum_type)})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = reduce(
            _add_without_overflow,
            (summand(matrix) for _, matrix in _iter_matrix_batches(batches, n_dims)),
            np.int64(0),
        )
        if isinstance(total, np.ndarray):
            offsets = range(0, len(total), _STRIP_SIZE)
            yield pa.record_batch(
                [
                    offsets,
                    [
                        total[offset : offset + _STRIP_SIZE].tolist()
                        for offset in offsets
                    ],
                ],
                schema=schema,
            )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition, from_arrow_schema(schema)
    )
    sums = F.array_compact(
        F.array(*(F.expr(f"sum(get(strip, {i}))") for i in range(_STRIP_SIZE)))
    )
    totals = pc.list_flatten(
        partial_sums.groupBy("first")
        .agg(sums.alias("strip"))
        .toArrow()
        .sort_by("first")["strip"]
    )
    return np.array(
        [
            int(value) if sum_type == _EXACT_DECIMAL_TYPE else value
            for value in totals.to_pylist()
        ],
        object,
    )


def _add_without_overflow(total: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Add two arrays, promoting int64 to slower Python integers only if the sum could overflow."""
    if total.dtype == more.dtype == np.int64:
        more = more.astype(
            _exact_dtype_for(_max_abs(total) + _max_abs(more)), copy=False
        )
    return total + more


def _iter_matrix_batches(
    batches: Iterator[pa.RecordBatch], n_dims: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of bounded size, each paired with its vectors as a matrix."""
    rows_per_chunk = max(_ENTRIES_PER_BATCH // max(n_dims, 1), _MIN_BATCH_ROWS)
    for batch in batches:
        if pc.any(pc.not_equal(pc.list_value_length(batch["vector"]), n_dims)).as_py():
            raise ValueError(f"the whitening takes vectors of {n_dims} dimensions")
        for offset in range(0, batch.num_rows, rows_per_chunk):
            chunk = batch.slice(offset, rows_per_chunk)
            yield chunk, pc.list_flatten(chunk["vector"]).to_numpy().reshape(
                chunk.num_rows, n_dims
            )


def _centre(
    matrix: np.ndarray, sums: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors minus the floor of the mean, and the remainders (n times the mean's fractional part)."""
    floor_mean = sums // n
    dtype = _exact_dtype_for(_max_abs(matrix) + _max_abs(floor_mean))
    return matrix.astype(dtype) - floor_mean.astype(dtype), sums % n


def _checked_floor(value: Column) -> Column:
    """Round down, raising an error on int64 overflow instead of saturating like ``floor``."""
    overflow_error = F.raise_error("an entry of an embedding is too large for the grid")
    return F.when(F.abs(value) < 2.0**63, F.floor(value)).otherwise(overflow_error)


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _exact_dtype_for(bound: int) -> type:
    """Return the fastest dtype that keeps integer arithmetic exact up to ``bound``."""
    return np.int64 if bound <= np.iinfo(np.int64).max else object

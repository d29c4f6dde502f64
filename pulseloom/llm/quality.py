"""Score document quality with a weighted k-nearest-neighbours (kNN) classifier.

Each text is a bag of hashed terms from four feature groups: words, word shapes, word recurrence distances
and text length. Latent semantic analysis (LSA), fitted on a bounded labelled sample, projects these to
low-dimensional unit vectors. The sample vectors are broadcast, and each task multiplies blocks of document
vectors against them to take a similarity-weighted vote of the nearest neighbours. Scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.arrays import (
    matrix_to_list_array,
    hash_strings,
    offsets_to_segment_ids,
    argsort_with_duplicate_flags,
    split_words,
    slice_batches_by_bytes,
)
from pulseloom.llm.corpus import map_batches, select_texts
from pulseloom.llm.labelled import SampleLimits, sample_labelled

MIN_SCORE = 0.3

_WORD_TERMS = 512
_SHAPE_TERMS = 256
_RECURRENCE_TERMS = 16
_LENGTH_TERMS = 16
_N_TERMS = _WORD_TERMS + _SHAPE_TERMS + _RECURRENCE_TERMS + _LENGTH_TERMS
_SHAPE_RULES = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}

# Unit vectors are quantised to integers so that dot products are exact in float32, regardless of summation order.
_VECTOR_NORM = 2048
_BLOCK_ROWS = 128


@dataclass(frozen=True)
class KnnConfig:
    """kNN settings. The broadcast holds ``sample.max_rows`` vectors of ``n_dimensions`` floats (2 MB by default)."""

    sample: SampleLimits = SampleLimits(max_rows=8192, max_bytes=256 << 20)
    n_dimensions: int = 64
    n_neighbours: int = 5


def score_quality(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the weighted fraction of nearest neighbours whose ``label`` is 1.

    A row's score depends only on its text. Each input row produces one output row, including duplicates
    and rows with a null id. Null and empty texts are scored as a single empty word, and long texts are not
    truncated. All neighbours tied for k-th place are included. A text with no similar neighbours gets the
    sample's positive rate, and every text gets 0.5 if no labelled document is found.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    return _score_rows(
        select_texts(docs), sample_labelled(docs, labels, config.sample), config
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    min_score: float = MIN_SCORE,
    config: KnnConfig = KnnConfig(),
) -> DataFrame:
    """Keep rows that score at least ``min_score``, preserving all columns. Each row is scored on its own text."""
    df = docs.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    scored = _score_rows(df, sample_labelled(docs, labels, config.sample), config)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Build a document-term matrix from the square roots of relative term frequencies within each feature group."""
    words = split_words(texts)
    text_idx = offsets_to_segment_ids(words.offsets)
    n_words = np.diff(words.offsets)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RULES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()

    positions, is_duplicate = argsort_with_duplicate_flags(words.codes, text_idx)
    recurrence = np.zeros(len(text_idx), np.int64)
    recurrence[positions[is_duplicate]] = _bit_length_bucket(
        np.diff(positions, prepend=0)[is_duplicate], _RECURRENCE_TERMS
    )

    def compute_frequencies(term_ids: np.ndarray, n_terms: int) -> np.ndarray:
        counts = np.bincount(
            text_idx * n_terms + term_ids, minlength=len(texts) * n_terms
        )
        return counts.reshape(-1, n_terms) / n_words[:, None]

    # Word and length features mostly reflect topic and language, so they get less weight than style features.
    feature_groups = [
        0.1
        * compute_frequencies(
            _hash_to_term_ids(pc.utf8_lower(words.distinct), _WORD_TERMS)[words.codes],
            _WORD_TERMS,
        ),
        compute_frequencies(
            _hash_to_term_ids(shapes.dictionary, _SHAPE_TERMS)[shapes.indices][
                words.codes
            ],
            _SHAPE_TERMS,
        ),
        compute_frequencies(recurrence, _RECURRENCE_TERMS),
        0.02 * np.eye(_LENGTH_TERMS)[_bit_length_bucket(n_words, _LENGTH_TERMS)],
    ]
    return np.sqrt(np.hstack(feature_groups), dtype=np.float32)


def fit_projection(weights: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of a document-term matrix as columns."""
    eigenvalues, eigenvectors = np.linalg.eigh((weights.T @ weights).astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, -n_dimensions:]


def compute_latent_vectors(weights: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Project rows into the latent space, scale them to a fixed norm and round to integer values."""
    vectors = weights @ projection
    norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
    return np.rint(vectors * (_VECTOR_NORM / norms)).astype(np.float32)


def predict_knn_scores(
    vectors: np.ndarray,
    train_vectors: np.ndarray,
    labels: np.ndarray,
    n_neighbours: int,
) -> np.ndarray:
    """Return the cosine-weighted mean label of each vector's nearest neighbours, ignoring non-positive similarities."""
    scores = np.full(len(vectors), labels.mean() if len(labels) else 0.5)
    kth = max(len(labels) - n_neighbours, 0)
    for start in range(0, len(vectors) if len(labels) else 0, _BLOCK_ROWS):
        similarities = vectors[start : start + _BLOCK_ROWS] @ train_vectors.T
        cutoffs = np.partition(similarities, kth, axis=1)[:, kth, None]
        row_idx, neighbour_idx = np.nonzero(similarities >= np.maximum(cutoffs, 1))
        weights = similarities[row_idx, neighbour_idx]
        total_weight, positive_weight = (
            np.bincount(row_idx, weights * mask, len(similarities))
            for mask in (1, labels[neighbour_idx])
        )
        np.divide(
            positive_weight,
            total_weight,
            out=scores[start : start + _BLOCK_ROWS],
            where=total_weight > 0,
        )
    return scores


def _score_rows(df: DataFrame, sample: DataFrame, config: KnnConfig) -> DataFrame:
    """Fit a model on ``sample`` and replace the ``text`` column with the predicted ``score``."""
    model = df.sparkSession.sparkContext.broadcast(
        _fit_model(sample, config.n_dimensions)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, train_vectors, labels = model.value
        for batch in slice_batches_by_bytes(batches):
            scores = predict_knn_scores(
                compute_latent_vectors(compute_term_weights(batch["text"]), projection),
                train_vectors,
                labels,
                config.n_neighbours,
            )
            yield batch.drop_columns("text").append_column("score", pa.array(scores))

    return map_batches(df, score_batches, df.drop("text").schema.add("score", "double"))


def _fit_model(
    sample: DataFrame, n_dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the LSA projection and return it with the sample's latent vectors and labels.

    The bounded sample's term weights are ten times the size of the model and are copied several times during
    decomposition, so fitting runs in a single executor task and only the model is collected to the driver.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            yield batch.drop_columns("text").append_column(
                "weights", matrix_to_list_array(compute_term_weights(batch["text"]))
            )

    def fit_lsa(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        examples = pa.Table.from_batches([first_batch, *batches]).sort_by("doc_id")
        weights = pc.list_flatten(examples["weights"]).to_numpy().reshape(-1, _N_TERMS)
        projection = fit_projection(weights, n_dimensions)
        model_arrays = (
            projection,
            compute_latent_vectors(weights, projection),
            examples["label"].to_numpy(),
        )
        yield pa.record_batch(
            [matrix_to_list_array(array.reshape(1, -1)) for array in model_arrays],
            ["projection", "vectors", "labels"],
        )

    features = map_batches(
        sample, extract_features, "doc_id long, label int, weights array<float>"
    ).repartition(1)
    schema = "projection array<double>, vectors array<float>, labels array<int>"
    model = map_batches(features, fit_lsa, schema).toArrow()
    if not model.num_rows:
        return (
            np.zeros((_N_TERMS, 0)),
            np.zeros((0, 0), np.float32),
            np.zeros(0, np.int32),
        )
    projection, vectors, labels = (
        pc.list_flatten(column).to_numpy() for column in model.columns
    )
    return projection.reshape(_N_TERMS, -1), vectors.reshape(len(labels), -1), labels


def _hash_to_term_ids(strings: pa.Array, n_terms: int) -> np.ndarray:
    return (hash_strings(strings) % n_terms).astype(np.int64)


def _bit_length_bucket(values: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket values by bit length (1 -> 1, 2 and 3 -> 2, and so on), capped at ``n_buckets - 1``."""
    return np.minimum(np.frexp(values)[1], n_buckets - 1)

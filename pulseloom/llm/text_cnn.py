"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word's embedding is the sum of two rows, looked up by the hashes of the word and its stem. Filters of
several widths are convolved over the whole text, followed by global max pooling and a logistic output
layer. A phrase therefore contributes equally regardless of document length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pulseloom.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    argsort_with_duplicate_flags,
    split_words,
    slice_batches_by_bytes,
)

_STEM_LETTERS = 4

# Texts are convolved in spans of this many words so that memory use doesn't grow with text length.
_SPAN_WORDS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters. Small datasets get extra epochs to reach ``min_steps``.

    max_embeddings: maximum number of rows in the embedding table, which takes at most 19 MB with the default dimensions.
    """

    max_embeddings: int = 1 << 18
    n_dimensions: int = 16
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    epochs: int = 3
    min_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.01
    seed: int = 0


class TextCnn(NamedTuple):
    """A trained text CNN.

    hashes: the sorted vocabulary. A hash must occur in at least two training texts to get an embedding;
        out-of-vocabulary hashes map to the zero vector in row 0.
    filters: one row per filter, zero-padded to the widest window.
    head: the output weight of each filter, followed by the intercept.
    """

    hashes: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    head: np.ndarray

    @classmethod
    def fit(cls, examples: pa.Table, config: TrainingConfig = TrainingConfig()) -> Self:
        """Train on the ``text`` and ``label`` columns. With no examples, the model scores every text as 0.5."""
        rng = np.random.default_rng(config.seed)
        hashes, label_scores = _build_vocabulary(examples, config.max_embeddings)
        network = _init_network(hashes, label_scores, config, rng)
        if not examples.num_rows:
            return network._replace(head=np.zeros_like(network.head))

        encoded_texts = []
        for chunk in slice_batches_by_bytes(examples.to_batches()):
            embedding_ids, offsets = network._encode(chunk["text"])
            encoded_texts += np.split(embedding_ids, offsets[1:-1])
        labels = examples["label"].to_numpy()
        optimizer = _Adam([network.filters, network.biases, network.head])
        n_steps = max(
            config.min_steps, config.epochs * len(encoded_texts) // config.batch_size
        )
        for step, batch in zip(
            range(n_steps),
            _iter_minibatches(len(encoded_texts), config.batch_size, rng),
        ):
            lr_scale = 1 - step / n_steps
            dense_grads, embedding_ids, embedding_grads = network.gradients(
                [encoded_texts[i] for i in batch], labels[batch]
            )
            optimizer.step(dense_grads, lr_scale * config.learning_rate)
            np.subtract.at(
                network.embeddings,
                embedding_ids[embedding_ids > 0],
                lr_scale * config.embedding_rate * embedding_grads[embedding_ids > 0],
            )
        return network

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        embedding_ids, offsets = self._encode(texts)
        pooled = np.zeros((len(texts), len(self.filters)), np.float32)
        for _, text_slice, text_starts, activations in self._convolve(
            embedding_ids, offsets
        ):
            pooled[text_slice] = np.maximum(
                pooled[text_slice],
                np.maximum.reduceat(activations, text_starts, axis=1).T,
            )
        return self._probabilities(pooled)

    def gradients(
        self, encoded_texts: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the summed log loss.

        Returns the dense gradients (filters, biases and head), the embedding ids, and the gradient for each id.
        Gradients flow only through each filter's max-pooled window, and only within that filter's width.
        """
        embedding_ids = np.concatenate(encoded_texts)
        pooled, positions = self._strongest(
            embedding_ids,
            lengths_to_offsets(np.array([len(text) for text in encoded_texts])),
        )
        errors = (self._probabilities(pooled) - labels).astype(np.float32)
        activation_grads = errors[:, None] * self.head[:-1] * (pooled > 0)
        window_embedding_ids = embedding_ids[
            positions[:, :, None] + np.arange(self._width)
        ]
        width_mask = self.filters.reshape(len(self.filters), self._width, -1).any(
            axis=2, keepdims=True
        )
        windows = (self._embed(window_embedding_ids) * width_mask).reshape(
            *pooled.shape, -1
        )
        filter_grads = np.einsum("tf,tfk->fk", activation_grads, windows)
        word_grads = (activation_grads[:, :, None] * self.filters).reshape(
            -1, self.embeddings.shape[1]
        )
        dense_grads = [
            filter_grads,
            activation_grads.sum(axis=0),
            np.append(errors @ pooled, errors.sum()),
        ]
        return (
            dense_grads,
            window_embedding_ids.ravel(),
            np.repeat(word_grads, 2, axis=0),
        )

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's two embedding ids and the text offsets. Each text is zero-padded to fill its last window."""
        words, hashes = _tokenize_and_hash(texts)
        positions = np.searchsorted(self.hashes, hashes, side="right")
        distinct_ids = np.where(
            self.hashes[positions - 1] == hashes, positions - 1, 0
        ).astype(np.int32)
        padding = (self._width - 1) * np.arange(len(texts) + 1)
        embedding_ids = np.zeros((len(words.codes) + padding[-1], 2), np.int32)
        embedding_ids[
            np.arange(len(words.codes)) + padding[offsets_to_segment_ids(words.offsets)]
        ] = distinct_ids[words.codes]
        return embedding_ids, words.offsets + padding

    def _embed(self, embedding_ids: np.ndarray) -> np.ndarray:
        return self.embeddings.take(
            embedding_ids[..., 0], axis=0
        ) + self.embeddings.take(embedding_ids[..., 1], axis=0)

    def _convolve(
        self, embedding_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each span's start, the slice of texts it overlaps, their offsets within it, and (filter, word) activations."""
        is_padding = np.zeros(len(embedding_ids), bool)
        is_padding[offsets[1:, None] - np.arange(1, self._width)] = True
        for start in range(0, len(embedding_ids) - self._width + 1, _SPAN_WORDS):
            embedded = self._embed(
                embedding_ids[start : start + _SPAN_WORDS + self._width - 1]
            )
            windows = sliding_window_view(embedded.ravel(), self.filters.shape[1])[
                :: embedded.shape[1]
            ].copy()
            activations = self.filters @ windows.T
            activations += self.biases[:, None]
            stop = start + len(windows)
            activations[:, np.flatnonzero(is_padding[start:stop])] = 0
            text_slice = slice(
                np.searchsorted(offsets, start, side="right") - 1,
                np.searchsorted(offsets, stop),
            )
            yield start, text_slice, np.maximum(
                offsets[text_slice] - start, 0
            ), activations

    def _strongest(
        self, embedding_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled activation (0 if none is positive) and its position for each text and filter."""
        pooled = np.zeros((len(offsets) - 1, len(self.filters)), np.float32)
        positions = np.zeros(pooled.shape, np.int64)
        for start, text_slice, text_starts, activations in self._convolve(
            embedding_ids, offsets
        ):
            for i, (text_start, text_activations) in enumerate(
                zip(text_starts, np.split(activations, text_starts[1:], axis=1)),
                text_slice.start,
            ):
                maxima = text_activations.max(axis=1)
                positions[i] = np.where(
                    maxima > pooled[i],
                    start + text_start + text_activations.argmax(axis=1),
                    positions[i],
                )
                pooled[i] = np.maximum(pooled[i], maxima)
        return pooled, positions

    def _probabilities(self, pooled: np.ndarray) -> np.ndarray:
        return (
            1
            + np.tanh((pooled.astype(np.float64) @ self.head[:-1] + self.head[-1]) / 2)
        ) / 2


def _tokenize_and_hash(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Split texts into lowercase alphanumeric tokens, and hash each distinct token and its stem.

    The hashes are even, which leaves the lowest bit free for a label.
    """
    words = split_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM\pN\s]+", " "))
    )
    stems = pc.utf8_slice_codeunits(
        words.distinct, 0, _STEM_LETTERS
    ).dictionary_encode()
    hashes = np.column_stack(
        [
            hash_strings(words.distinct),
            hash_strings(stems.dictionary, seed=1)[stems.indices],
        ]
    )
    return words, hashes << 1


def _build_vocabulary(
    examples: pa.Table, max_size: int, z_score: float = 2.5
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that occur in multiple texts, and a score from 0 to 1 for how strongly each predicts label 1.

    The score measures how far the Wilson lower bound on the hash's positive rate exceeds the base rate.
    Entry 0 is reserved for out-of-vocabulary hashes. The vocabulary is capped at ``max_size`` entries,
    ranked by score and then by document frequency.
    """
    occurrences = [np.zeros(0, np.uint64)]
    for chunk in slice_batches_by_bytes(examples.to_batches()):
        words, hashes = _tokenize_and_hash(chunk["text"])
        text_indices = offsets_to_segment_ids(words.offsets)
        for token_hashes in hashes[words.codes].T:
            order, is_duplicate = argsort_with_duplicate_flags(
                token_hashes >> 32, text_indices
            )
            unique_indices = order[~is_duplicate]
            occurrences.append(
                token_hashes[unique_indices]
                | chunk["label"]
                .to_numpy()
                .astype(np.uint64)[text_indices[unique_indices]]
            )
    labeled_hashes, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    hashes, inverse = np.unique(labeled_hashes >> 1 << 1, return_inverse=True)
    doc_freq = np.bincount(inverse, counts)
    n_positive = np.bincount(inverse, counts * (labeled_hashes & 1))
    base_rate = (n_positive.sum() + 1) / (doc_freq.sum() + 2)
    margin = z_score * np.sqrt(
        n_positive * (doc_freq - n_positive) / doc_freq + z_score**2 / 4
    )
    lower_bound = (n_positive + z_score**2 / 2 - margin) / (doc_freq + z_score**2)
    label_scores = np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    ranked = np.lexsort((-doc_freq, -label_scores))
    selected = np.sort(ranked[doc_freq[ranked] > 1][: max_size - 1])
    return np.insert(hashes[selected], 0, 0), np.insert(label_scores[selected], 0, 0)


def _init_network(
    hashes: np.ndarray,
    label_scores: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialize the network weights.

    Max pooling passes a gradient to one window per text, so a randomly initialized network tends to overfit to
    rare words instead of finding predictive ones. To avoid this, one dimension of each embedding is seeded with its
    label score, and each filter initially responds to one dimension. Different features then mostly activate
    different filters and add up, which separates an abusive text from one with a single incidental word.
    """
    embeddings = rng.normal(0, 0.01, (len(hashes), config.n_dimensions))
    embeddings[
        np.arange(len(hashes)), (hashes >> 1) % config.n_dimensions
    ] += label_scores
    embeddings[0] = 0
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = rng.normal(0, 0.1, (len(widths), max(config.widths), config.n_dimensions))
    filters[
        np.arange(len(widths)), :, np.arange(len(widths)) % config.n_dimensions
    ] += 1
    width_mask = np.arange(filters[0].size) < widths[:, None] * config.n_dimensions
    biases = -rng.uniform(0, 0.5, len(widths))
    head = np.append(np.full(len(widths), 0.6), -3)
    weights = (embeddings, filters.reshape(width_mask.shape) * width_mask, biases, head)
    return TextCnn(hashes, *(weight.astype(np.float32) for weight in weights))


def _iter_minibatches(
    n_texts: int, size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    while True:
        yield from np.array_split(rng.permutation(n_texts), -(-n_texts // size))


class _Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._n_steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._n_steps += 1
        bias_corrected_rate = (
            learning_rate * np.sqrt(1 - 0.999**self._n_steps) / (1 - 0.9**self._n_steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )

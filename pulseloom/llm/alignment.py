"""Banded alignment of word sequences (Ukkonen, 1985), vectorized over many pairs."""

import math

import numpy as np

from pulseloom.llm.arrays import TokenizedTexts

_UNREACHED = -(1 << 40)
_MAX_WORDS_PER_BATCH = 1 << 18


def max_edit_distance(longer_length: np.ndarray, threshold: float) -> np.ndarray:
    """Return the largest edit distance for which the similarity, 1 - edits / length, is at least ``threshold``."""
    return np.floor((1 - threshold + math.ulp(1.0)) * longer_length).astype(np.int64)


def are_similar(
    words: TokenizedTexts, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each pair of texts, given by index, has an edit similarity of at least ``threshold``."""
    lengths = np.diff(words.offsets)
    return within_edit_distance(
        words,
        left,
        right,
        max_edit_distance(np.maximum(lengths[left], lengths[right]), threshold),
    )


def within_edit_distance(
    words: TokenizedTexts, left: np.ndarray, right: np.ndarray, max_edits: np.ndarray
) -> np.ndarray:
    """Return whether each pair of texts has a word-level Levenshtein distance of at most ``max_edits``.

    For each edit count, this tracks the furthest reachable row on each diagonal of the dynamic programming matrix.
    The band contains only diagonals that can still reach the final cell, and a pair is accepted early
    once its remaining edit budget covers replacing all remaining words. Memory is linear. Time is roughly
    O(n + d^2), where n is the text length and d is the number of edits tried.
    """
    lengths = np.diff(words.offsets)
    is_match = np.zeros(len(left), bool)
    active = np.flatnonzero(np.abs(lengths[right] - lengths[left]) <= max_edits)
    edits = 0
    diagonals = np.arange(1)
    rows = np.zeros((len(active), 1), np.int64)
    while len(active):
        left_idx = left[active, None]
        right_idx = right[active, None]
        edit_budget = max_edits[active, None] - edits
        in_band = (
            np.abs(diagonals - (lengths[right_idx] - lengths[left_idx])) <= edit_budget
        )
        last_rows = np.minimum(lengths[left_idx], lengths[right_idx] - diagonals)
        rows = np.where(in_band, np.minimum(rows, last_rows), _UNREACHED)

        can_extend = in_band & (rows < last_rows)
        starts = (words.offsets[left_idx] + rows)[can_extend], (
            words.offsets[right_idx] + rows + diagonals
        )[can_extend]
        rows[can_extend] += _common_prefix_lengths(
            words.codes, *starts, (last_rows - rows)[can_extend]
        )

        accepted = (
            np.maximum(lengths[left_idx], lengths[right_idx] - diagonals) - rows
            <= edit_budget
        ).any(axis=1)
        is_match[active[accepted]] = True
        still_active = ~accepted & (edit_budget[:, 0] > 0)
        first, last = np.flatnonzero(in_band.any(axis=0))[[0, -1]]
        active = active[still_active]
        edits = edits + 1
        diagonals = np.arange(diagonals[first] - 1, diagonals[last] + 2)
        padded = np.full((len(active), len(diagonals) + 2), _UNREACHED)
        padded[:, 2:-2] = rows[still_active, first : last + 1]
        rows = np.maximum(
            np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1, padded[:, :-2]
        )
    return is_match


def _common_prefix_lengths(
    codes: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of start offsets into ``codes``, capped at ``limits``.

    Most matches are short, so the lookahead starts small and grows.
    """
    lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(codes[left_starts] == codes[right_starts])
    stride = 1
    while len(active):
        stride = max(min(8 * stride, _MAX_WORDS_PER_BATCH // len(active)), 1)
        offsets = lengths[active, None] + np.arange(stride)
        stop_mask = codes.take(
            left_starts[active, None] + offsets, mode="clip"
        ) != codes.take(right_starts[active, None] + offsets, mode="clip")
        stop_mask |= offsets >= limits[active, None]
        is_done = stop_mask.any(axis=1)
        lengths[active] += np.where(is_done, stop_mask.argmax(axis=1), stride)
        active = active[~is_done]
    return lengths

"""Array helpers for the work inside tasks: slices of bounded size, words and hashes."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

# Counted for every row, so that a slice of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 512


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    n_bytes: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches into equal runs of whole rows that hold about ``n_bytes`` in the given columns, plus one row."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        filled = np.cumsum(sizes + _ROW_OVERHEAD_BYTES)
        total = filled.max(initial=1)
        starts = np.flatnonzero(
            np.diff((filled - 1) * round(total / n_bytes) // total, prepend=-1)
        )
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)


class TokenizedTexts(NamedTuple):
    """The words of several texts. Those of text ``i`` are ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split at white space. A text without words counts as one empty word, so no run is ever empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    coded = lists.flatten().dictionary_encode()
    return TokenizedTexts(
        coded.dictionary,
        coded.indices.to_numpy(),
        lists.offsets.to_numpy().astype(np.int64),
    )


def split_words_ignore_case(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """``split_words`` without regard to case."""
    return split_words(
        pc.utf8_lower(
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
    )


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    digest = xxhash.xxh3_64_intdigest
    return np.array(
        [
            digest(value, seed)
            for value in strings.cast(pa.large_binary()).to_numpy(False)
        ],
        np.uint64,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit numbers, one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def argsort_with_duplicate_flags(
    values: np.ndarray, run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The places of 32-bit values by value and then place, and whether each repeats the one before it in its run."""
    packed = np.sort(
        values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    )
    places = (packed & 0xFFFFFFFF).astype(np.int64)
    repeats = np.zeros(len(values), bool)
    repeats[1:] = (np.diff(packed >> 32) == 0) & (np.diff(run[places]) == 0)
    return places, repeats


def occurrence_numbers(values: np.ndarray, run: np.ndarray) -> np.ndarray:
    """How often each 32-bit value has occurred earlier in its own run."""
    places, repeats = argsort_with_duplicate_flags(values, run)
    steps = np.arange(len(values))
    numbers = np.empty(len(values), np.uint64)
    numbers[places] = steps - np.maximum.accumulate(np.where(repeats, 0, steps))
    return numbers


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as one list."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def collect_lists_by_key(addresses: np.ndarray, *columns: np.ndarray) -> list[pa.Array]:
    """The distinct addresses, and for each column the list of its values at each. A pack travels as one row."""
    order, (distinct, sizes) = np.argsort(addresses, kind="stable"), np.unique(
        addresses, return_counts=True
    )
    packs = (
        pa.ListArray.from_arrays(lengths_to_offsets(sizes), values[order])
        for values in columns
    )
    return [pa.array(distinct.astype(np.int64)), *packs]

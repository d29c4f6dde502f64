"""Bin-pack tokenized documents into as few training sequences as possible using large-item matching.

A sequence holds at most two pieces longer than a third of its capacity, so these large pieces are paired
greedily: the longest with the longest that still fits. The remaining pieces are placed using best-fit
decreasing.

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed from the
length histogram, whose size depends only on the capacity. Each piece is then assigned a position by its
row number among pieces of the same length.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_batches_by_bytes,
)
from pulseloom.llm.corpus import map_batches, select_texts
from pulseloom.llm.tokenizing import (
    CACHE_SLICE_BYTES,
    ChunkCache,
    Encoder,
    read_tokenizer,
)
from pulseloom.operators.hot_keys import with_row_numbers
from pulseloom.runtime import materialize

MAX_SEQUENCE_LENGTH = 2048
TOKEN_ID_DTYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only the first piece of a document can be shorter than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text yields only the EOS token. Rows are processed
    independently, so duplicate rows produce duplicate pieces and a null ``doc_id`` is passed through.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(_make_id_encoder(Tokenizer.from_str(tokenizer_json)))
        for batch in slice_batches_by_bytes(batches, CACHE_SLICE_BYTES):
            token_ids, offsets = cache.apply(batch["text"])
            token_ids = np.insert(
                token_ids.astype(TOKEN_ID_DTYPE), offsets[1:], eos_token_id
            )
            yield _split_into_pieces(
                batch["doc_id"], token_ids, np.diff(offsets) + 1, capacity
            )

    return map_batches(
        select_texts(docs),
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    Existing columns with those names are replaced. All other columns are preserved, so drop ``ids`` first
    if only the layout is needed. The result is independent of partitioning. Duplicate pieces are placed
    separately, and empty input returns no rows. Raises ``ValueError`` for a length outside 1 to ``capacity``.
    """
    payload = F.struct(*pieces.drop("sequence_id", "offset").columns)
    materialized = materialize(
        pieces.select(
            "length", payload.alias("carried"), F.xxhash64(payload).alias("identity")
        )
    )
    histogram = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"pieces must hold 1 to {capacity} tokens")

    plan = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), Placement._fields)
    )
    numbered = with_row_numbers(
        materialized, ["length"], ["identity", "carried"], "serial"
    )
    joined = numbered.join(F.broadcast(placements), "length").withColumn(
        "nth", F.expr("serial - first_serial")
    )
    return joined.filter("nth >= 0 AND nth < n_sequences * per_sequence").select(
        "carried.*",
        F.expr("first_sequence + nth DIV per_sequence").alias("sequence_id"),
        F.expr("first_offset + nth % per_sequence * length").alias("offset"),
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning the layout with an ``ids_crc32`` checksum instead of the token ids."""
    pieces = tokenize_and_split(docs, capacity, tokenizer_path=tokenizer_path)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


class Placement(NamedTuple):
    """A range of consecutively numbered, equal-length pieces distributed evenly across consecutive sequences."""

    length: int
    first_serial: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    Each length adds at most a few ranges of identically packed sequences, so the plan size is bounded by
    the capacity regardless of the number of pieces.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        plan.fit_small(length)
    return plan.placements


class _SequenceRange(NamedTuple):
    """A range of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    size: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._waiting = dict(histogram)
        self._capacity = capacity
        self._n_sequences = 0
        self._by_gap: list[_SequenceRange] = []

    def match_large(self, lengths: list[int]) -> None:
        """Place all large pieces by repeatedly pairing the longest remaining one with the longest that still fits."""
        remaining = self._waiting
        while lengths := [length for length in lengths if remaining[length]]:
            longest = lengths[-1]
            candidates = lengths if remaining[longest] > 1 else lengths[:-1]
            n_fitting = bisect_right(candidates, self._capacity - longest)
            if not n_fitting:
                filled_range = self._put(longest, 1, self._open(remaining[longest]))
            elif (paired_length := candidates[n_fitting - 1]) == longest:
                filled_range = self._put(
                    longest, 2, self._open(remaining[longest] // 2)
                )
            else:
                new_range = self._open(
                    min(remaining[longest], remaining[paired_length])
                )
                filled_range = self._put(
                    paired_length, 1, self._put(longest, 1, new_range)
                )
            insort(self._by_gap, filled_range)

    def fit_small(self, length: int) -> None:
        """Place all pieces of this length by best fit. A chosen gap remains the best fit until no more pieces fit."""
        while n_remaining := self._waiting[length]:
            best_fit_idx = bisect_left(self._by_gap, (length,))
            if best_fit_idx < len(self._by_gap):
                gap, first, size = self._by_gap.pop(best_fit_idx)
            else:
                gap, first, size = self._open(
                    -(-n_remaining // (self._capacity // length))
                )
            per_sequence = min(gap // length, n_remaining)
            n_used = min(size, n_remaining // per_sequence)
            insort(
                self._by_gap,
                self._put(length, per_sequence, _SequenceRange(gap, first, n_used)),
            )
            if n_used < size:
                insort(self._by_gap, _SequenceRange(gap, first + n_used, size - n_used))

    def _open(self, size: int) -> _SequenceRange:
        self._n_sequences += size
        return _SequenceRange(self._capacity, self._n_sequences - size, size)

    def _put(
        self, length: int, per_sequence: int, target: _SequenceRange
    ) -> _SequenceRange:
        first_serial = self._histogram[length] - self._waiting[length]
        offset = self._capacity - target.gap
        self.placements.append(
            Placement(
                length, first_serial, target.first, target.size, per_sequence, offset
            )
        )
        self._waiting[length] -= per_sequence * target.size
        return target._replace(gap=target.gap - per_sequence * length)


def _make_id_encoder(tokenizer: Tokenizer) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    n_bytes_by_id = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    n_bytes_by_id |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    byte_lengths = np.array(
        [n_bytes_by_id.get(token_id, 0) for token_id in range(max(n_bytes_by_id) + 1)]
    )

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return token_ids, byte_lengths[token_ids]

    return encode


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-n_tokens // capacity))
    doc_idx = offsets_to_segment_ids(piece_offsets)
    piece_idx = np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    lengths = np.where(piece_idx == 0, (n_tokens[doc_idx] - 1) % capacity + 1, capacity)
    token_offsets = lengths_to_offsets(lengths)
    buffers = [
        None,
        pa.py_buffer((token_offsets * TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": token_offsets[:-1] - token_offsets[piece_offsets[doc_idx]],
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )

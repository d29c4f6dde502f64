"""Prune documents that can't be linked to any other group, using exact filters that never generate document pairs.

Every filter checks which keys are shared, meaning they have more than one owner (usually a group). Documents are
hash-partitioned into batches. Each batch sends its distinct keys once and receives the ones that are shared.
The cost is therefore linear regardless of key skew, and only hashes and ids are exchanged.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pulseloom.llm.alignment import max_edit_distance
from pulseloom.llm.arrays import (
    split_words_ignore_case,
    hash_strings,
    lengths_to_offsets,
    offsets_to_segment_ids,
    collect_lists_by_key,
    mix_bits,
)

_KEYS_PER_BUNDLE = 1 << 19

# Above this many shared signatures, a document has too many signature pairs to enumerate.
_FEW_SIGNATURES = 32


class _DocumentKeys(NamedTuple):
    """Parallel arrays of 64-bit keys (``values``), their row indices (``holders``) and their owner ids (``parties``)."""

    values: np.ndarray
    holders: np.ndarray
    parties: np.ndarray


# Takes a batch of documents, their keys and a mask of the shared keys, and returns the rows to keep.
_RowFilter = Callable[[pa.Table, _DocumentKeys, np.ndarray], pa.Table]


def apply_prefix_filter(candidates: DataFrame, min_shared: int) -> DataFrame:
    """Keep the ``buckets`` (sorted rarest first) that could be a candidate pair's rarest, and drop rows left with none.

    In a large corpus, many documents share a few signatures by chance, each with a different document. Documents
    with few signatures therefore check whether another document has one of their signature pairs, or whether a
    document with many signatures is in their bucket. A candidate pair's rarest shared signature also can't be among
    either document's ``min_shared - 1`` most common ones.
    """

    def enumerate_prefix_pairs(rows: pa.Table) -> tuple[np.ndarray, ...]:
        signatures, row_indices = flatten_buckets(rows)
        n_buckets = np.bincount(row_indices)
        n_following = (
            np.cumsum(n_buckets)[row_indices] - np.arange(len(row_indices)) - 1
        )
        has_many = n_buckets[row_indices] > _FEW_SIGNATURES
        prefix_indices = np.flatnonzero(n_following >= min_shared - 1)
        pair_offsets = lengths_to_offsets(
            np.where(has_many, 0, n_following)[prefix_indices]
        )
        first = prefix_indices[offsets_to_segment_ids(pair_offsets)]
        second = (
            first
            + 1
            + np.arange(len(first))
            - pair_offsets[offsets_to_segment_ids(pair_offsets)]
        )
        return signatures, row_indices, has_many, prefix_indices, first, second

    def extract_keys(rows: pa.Table) -> _DocumentKeys:
        signatures, row_indices, has_many, prefix_indices, first, second = (
            enumerate_prefix_pairs(rows)
        )
        pair_hashes = (
            mix_bits(signatures[first].view(np.uint64)).view(np.int64)
            ^ signatures[second]
        )
        owners = np.append(
            has_many[prefix_indices], rows["doc_id"].to_numpy()[row_indices[first]]
        )
        return _DocumentKeys(
            np.append(signatures[prefix_indices], pair_hashes),
            row_indices[np.append(prefix_indices, first)],
            owners,
        )

    def prune_buckets(
        rows: pa.Table, _: _DocumentKeys, is_shared: np.ndarray
    ) -> pa.Table:
        _, _, keep_mask, prefix_indices, first, _ = enumerate_prefix_pairs(rows)
        keep_mask[np.append(prefix_indices, first)[is_shared]] = True
        return _filter_buckets(rows, keep_mask)

    if min_shared == 1:
        return candidates
    n_shared = F.size("buckets")
    n_keys = F.when(n_shared > _FEW_SIGNATURES, n_shared).otherwise(
        n_shared * (n_shared + 1) / 2
    )
    return _filter_by_shared_keys(candidates, n_keys, extract_keys, prune_buckets)


def keep_cross_group_buckets(members: DataFrame) -> DataFrame:
    """Keep each row's ``buckets`` that are shared with another ``group``, and drop rows left with none."""

    def extract_keys(rows: pa.Table) -> _DocumentKeys:
        signatures, row_indices = flatten_buckets(rows)
        return _DocumentKeys(
            signatures, row_indices, rows["group"].to_numpy()[row_indices]
        )

    return _filter_by_shared_keys(
        members,
        F.size("buckets"),
        extract_keys,
        lambda rows, _, kept: _filter_buckets(rows, kept),
    )


def filter_by_ngram_overlap(members: DataFrame, similarity: float) -> DataFrame:
    """Drop rows whose ``text`` shares too few n-grams with any other ``group`` to reach ``similarity``.

    Each unigram or bigram missing from the other text requires an edit, and non-overlapping n-grams require
    separate edits. Unmatched words also put an upper bound on the other text's length.
    """

    def filter_rows(
        rows: pa.Table, keys: _DocumentKeys, is_shared: np.ndarray
    ) -> pa.Table:
        row_indices, (unmatched_unigram, unmatched_bigram) = keys.holders.reshape(
            2, -1
        )[0], ~is_shared.reshape(2, -1)
        has_next_word = np.append(row_indices[1:] == row_indices[:-1], False)
        unmatched_bigram &= ~unmatched_unigram & ~(
            np.roll(unmatched_unigram, -1) & has_next_word
        )
        positions = np.arange(len(row_indices))
        run_starts = np.maximum.accumulate(
            np.where(np.roll(unmatched_bigram & has_next_word, 1), 0, positions)
        )
        needs_edit = unmatched_unigram | unmatched_bigram & (
            (positions - run_starts) % 2 == 0
        )

        n_words, n_matched, n_edits = (
            np.bincount(row_indices, weights)
            for weights in (None, ~unmatched_unigram, needs_edit)
        )
        max_length = np.floor(n_matched / similarity + 1e-6)
        return rows.filter(
            (max_length >= n_words)
            & (n_edits <= max_edit_distance(max_length, similarity))
        )

    return _filter_by_shared_keys(
        members, F.octet_length("text") / 2 + 2, _unigram_and_bigram_keys, filter_rows
    )


def group_into_batches(
    members: DataFrame, n_keys: Column, by: Sequence[Column | str] = ("doc_id",)
) -> tuple[GroupedData, int]:
    """Hash rows into batches of bounded size. Return the rows grouped by batch id (``bundle``) and the batch count.

    ``n_keys`` is the size of a row. Rows with equal ``by`` values go to the same batch, so they should fill only
    a small fraction of one.
    """
    n_batches = int(members.agg(F.sum(n_keys)).first()[0] or 0) // _KEYS_PER_BUNDLE + 1
    return (
        members.withColumn("bundle", F.pmod(F.xxhash64(*by), n_batches)).groupBy(
            "bundle"
        ),
        n_batches,
    )


def flatten_buckets(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened ``buckets`` column and the row index of each element."""
    return (
        pc.list_flatten(rows["buckets"]).to_numpy(),
        pc.list_parent_indices(rows["buckets"]).to_numpy(),
    )


def _filter_buckets(rows: pa.Table, kept: np.ndarray) -> pa.Table:
    signatures, row_indices = flatten_buckets(rows)
    n_remaining = np.bincount(row_indices[kept], minlength=rows.num_rows)
    remaining = pa.ListArray.from_arrays(
        lengths_to_offsets(n_remaining), signatures[kept]
    )
    return rows.set_column(
        rows.schema.get_field_index("buckets"), "buckets", remaining
    ).filter(n_remaining > 0)


def _unigram_and_bigram_keys(rows: pa.Table) -> _DocumentKeys:
    """Return all unigram keys followed by all bigram keys. A text's last word is paired with an end-of-text marker."""
    words = split_words_ignore_case(rows["text"])
    hashes = hash_strings(words.distinct)[words.codes]
    next_hashes = np.roll(hashes, -1)
    next_hashes[words.offsets[1:] - 1] = 0
    values = np.append(hashes, mix_bits(mix_bits(hashes) + next_hashes))
    row_indices = np.tile(offsets_to_segment_ids(words.offsets), 2)
    return _DocumentKeys(
        values.view(np.int64), row_indices, rows["group"].to_numpy()[row_indices]
    )


def _filter_by_shared_keys(
    members: DataFrame,
    n_keys: Column,
    extract_keys: Callable[[pa.Table], _DocumentKeys],
    row_filter: _RowFilter,
) -> DataFrame:
    """Find the keys that have more than one owner, then apply ``row_filter`` to each batch.

    ``members`` is scanned three times, so it should be cheap to read. ``n_keys`` estimates a row's key count.
    """
    batches, n_batches = group_into_batches(members, n_keys)

    def emit_key_owners(rows: pa.Table) -> pa.Table:
        doc_keys = extract_keys(rows)
        distinct, min_owner, max_owner = _min_max_owner_per_key(
            doc_keys.values, doc_keys.parties
        )
        keys = np.append(distinct, distinct[min_owner < max_owner])
        owners = np.append(min_owner, max_owner[min_owner < max_owner])
        packed = pa.table(
            collect_lists_by_key(keys % n_batches, keys, owners),
            ["part", "keys", "parties"],
        )
        return packed.append_column(
            "bundle", pa.repeat(rows["bundle"][0], packed.num_rows)
        )

    def find_shared_keys(partition: pa.Table) -> pa.Table:
        keys, owners = (
            pc.list_flatten(partition[name]).to_numpy() for name in ("keys", "parties")
        )
        batch_ids = (
            partition["bundle"]
            .take(pc.list_parent_indices(partition["keys"]))
            .to_numpy()
        )
        distinct, min_owner, max_owner = _min_max_owner_per_key(keys, owners)
        is_shared = _is_in(keys, distinct[min_owner < max_owner])
        return pa.table(
            collect_lists_by_key(batch_ids[is_shared], keys[is_shared]),
            ["asker", "contested"],
        )

    def filter_batch(rows: pa.Table, batch_shared_keys: pa.Table) -> pa.Table:
        doc_keys = extract_keys(rows)
        is_shared = _is_in(
            doc_keys.values, pc.list_flatten(batch_shared_keys["contested"]).to_numpy()
        )
        return row_filter(rows.drop_columns("bundle"), doc_keys, is_shared)

    key_owners = batches.applyInArrow(
        emit_key_owners, "part long, keys array<long>, parties array<long>, bundle long"
    )
    shared_keys = key_owners.groupBy("part").applyInArrow(
        find_shared_keys, "asker long, contested array<long>"
    )
    return batches.cogroup(shared_keys.groupBy("asker")).applyInArrow(
        filter_batch, members.schema.toNullable()
    )


def _min_max_owner_per_key(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys and the minimum and maximum owner id of each."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return (
        keys[starts],
        np.minimum.reduceat(owners, starts),
        np.maximum.reduceat(owners, starts),
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(False)

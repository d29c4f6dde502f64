"""Prune near-duplicate candidates in each bucket with compact word bitmaps, so only likely matches' texts are shuffled.

Each word, hashed with its occurrence number, toggles one bit of the text's bitmap. A substitution therefore
changes at most two bits, and an insertion or deletion one. Texts whose Hamming distance exceeds what the allowed edits
can explain would fail alignment, so there are no false negatives (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.alignment import max_edit_distance
from pulseloom.llm.arrays import (
    matrix_to_list_array,
    split_words_ignore_case,
    hash_strings,
    occurrence_numbers,
    offsets_to_segment_ids,
    mix_bits,
    slice_batches_by_bytes,
)
from pulseloom.llm.corpus import map_batches
from pulseloom.llm.linking import merge_component_roots
from pulseloom.runtime import broadcast_if_small, materialize_compact, get_parallelism

_BITS_PER_WORD, _LEAST_BITS = 4, 256
_LARGEST_BUCKET = 8192

# Target partition size and per-entry overhead (excluding the bitmap), both in longs.
_LONGS_PER_PART, _ENTRY_LONGS = 1 << 19, 5


def filter_candidate_members(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    """Keep the (``doc_id``, ``group``, ``buckets``) rows that may match another group in a shared bucket.

    The output ``buckets`` connect only these candidates. The input buckets also connect texts that merely share a
    line, which transitively links much of a large corpus. A bucket with too many similar-length texts for one
    task is passed through unfiltered.
    """

    def rebucket_partition(partition: pa.Table) -> pa.Table:
        return _likely_partners(partition, similarity)

    bitmaps = build_word_bitmaps(texts, similarity)
    member_bitmaps = materialize_compact(
        members.join(bitmaps, "doc_id").withColumn("width", F.size("bitmap"))
    )
    n_longs = (
        member_bitmaps.agg(
            F.sum(F.size("buckets").cast("long") * (F.col("width") + _ENTRY_LONGS))
        ).first()[0]
        or 0
    )
    n_tasks = get_parallelism(members.sparkSession)
    bucket_keys = ["bucket", "width"]

    entries = member_bitmaps.withColumn("bucket", F.explode("buckets")).drop("buckets")
    bucket_sizes = entries.groupBy(*bucket_keys).count()
    oversized_buckets = broadcast_if_small(
        materialize_compact(
            bucket_sizes.filter(F.col("count") > _LARGEST_BUCKET).select(*bucket_keys)
        )
    )
    return (
        entries.join(oversized_buckets, bucket_keys, "left_anti")
        .withColumn(
            "part",
            F.pmod(F.xxhash64("bucket"), max(n_tasks, n_longs // _LONGS_PER_PART)),
        )
        .repartition(n_tasks, "part", "width")
        .groupBy("part", "width")
        .applyInArrow(rebucket_partition, "doc_id long, group long, bucket long")
        .union(
            entries.join(oversized_buckets, bucket_keys, "left_semi").select(
                "doc_id", "group", "bucket"
            )
        )
        .groupBy("doc_id", "group")
        .agg(F.collect_set("bucket").cast("array<long>").alias("buckets"))
    )


def build_word_bitmaps(texts: DataFrame, similarity: float) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``bitmap`` for each text, at every width needed to find its near-duplicates."""

    def compute_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            bitmaps
            for batch in slice_batches_by_bytes(batches)
            for bitmaps in _iter_bitmap_batches(batch, similarity)
        )

    return map_batches(
        texts, compute_bitmaps, "doc_id long, n_words long, bitmap array<long>"
    )


def find_candidates_in_tiles(tiles: DataFrame, similarity: float) -> DataFrame:
    """Return each ``doc_id`` with a candidate match in a bitmap tile, and ``buckets`` connecting only candidates."""

    def find_tile_candidates(tile: pa.Table) -> pa.Table:
        entries = tile.append_column("bucket", tile["circle"])
        side = "group" if tile["left"][0] == tile["right"][0] else "block"
        return _likely_partners(entries, similarity, side)

    tile_keys = ["circle", "left", "right", "width"]
    return (
        tiles.withColumn("width", F.size("bitmap"))
        .repartition(get_parallelism(tiles.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(find_tile_candidates, "doc_id long, group long, bucket long")
        .groupBy("doc_id")
        .agg(F.collect_set("bucket").alias("buckets"))
    )


def _bitmap_widths(n_words: np.ndarray) -> np.ndarray:
    """Return the bitmap width in longs for each word count, rounded up to a power of two."""
    return 2 ** np.ceil(
        np.log2(np.maximum(n_words * _BITS_PER_WORD, _LEAST_BITS) / 64)
    ).astype(np.int64)


def _iter_bitmap_batches(
    batch: pa.RecordBatch, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield each text's bitmap at its own width and at every smaller width a near-duplicate could have."""
    words = split_words_ignore_case(batch["text"])
    text_indices = offsets_to_segment_ids(words.offsets)
    lengths = np.diff(words.offsets)
    hashes = mix_bits(
        hash_strings(words.distinct)[words.codes]
        + occurrence_numbers(words.codes, text_indices)
    )
    slots = (hashes >> 6).view(np.int64)
    bit_masks = (np.uint64(1) << (hashes & 63)).view(np.int64)
    min_widths = _bitmap_widths(lengths - max_edit_distance(lengths, similarity))
    max_widths = _bitmap_widths(lengths)
    width = min_widths.min()
    while width <= max_widths.max():
        if (has_width := (min_widths <= width) & (width <= max_widths)).any():
            word_mask = has_width[text_indices]
            bitmaps = np.zeros((has_width.sum(), width), np.int64)
            rows = (np.cumsum(has_width) - 1)[text_indices[word_mask]]
            np.bitwise_xor.at(
                bitmaps.ravel(),
                rows * width + slots[word_mask] % width,
                bit_masks[word_mask],
            )
            columns = [
                batch["doc_id"].filter(has_width),
                lengths[has_width],
                matrix_to_list_array(bitmaps),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_words", "bitmap"])
        width *= 2


def _likely_partners(
    entries: pa.Table, similarity: float, side: str = "group"
) -> pa.Table:
    """Return the documents with a candidate match, bucketed by the minimum id in their connected component.

    ``entries`` must contain complete buckets at a single bitmap width. After sorting by bucket and length, each
    entry is compared with the preceding entries in its bucket that are long enough to be near-duplicates.
    A candidate pair must differ in both ``group`` and the column named by ``side``.
    """
    entries = entries.sort_by([("bucket", "ascending"), ("n_words", "ascending")])
    groups, sides, lengths = (
        entries[name].to_numpy() for name in ("group", side, "n_words")
    )
    bitmaps = (
        pc.list_flatten(entries["bitmap"])
        .to_numpy()
        .view(np.uint64)
        .reshape(entries.num_rows, -1)
    )
    doc_ids, first_rows, doc_indices = np.unique(
        entries["doc_id"].to_numpy(), return_index=True, return_inverse=True
    )
    sort_keys = (
        np.unique(entries["bucket"].to_numpy(), return_inverse=True)[1] << 32
    ) + lengths
    max_edits = max_edit_distance(lengths, similarity)
    active_rows = np.arange(entries.num_rows)
    roots = np.arange(len(doc_ids))
    max_lags = active_rows - np.searchsorted(sort_keys, sort_keys - max_edits)
    for lag in range(1, max_lags.max() + 1):
        active_rows = active_rows[max_lags[active_rows] >= lag]
        rows = active_rows[
            (groups[active_rows] != groups[active_rows - lag])
            & (sides[active_rows] != sides[active_rows - lag])
        ]
        rows = rows[roots[doc_indices[rows]] != roots[doc_indices[rows - lag]]]
        hamming_distances = np.bitwise_count(bitmaps[rows] ^ bitmaps[rows - lag]).sum(
            axis=1, dtype=np.int64
        )
        if len(
            candidates := rows[
                hamming_distances + lengths[rows] - lengths[rows - lag]
                <= 2 * max_edits[rows]
            ]
        ):
            roots = merge_component_roots(
                roots, doc_indices[candidates], doc_indices[candidates - lag]
            )
    has_candidate = np.bincount(roots)[roots] > 1
    return pa.table(
        [doc_ids, groups[first_rows], doc_ids[roots]], ["doc_id", "group", "bucket"]
    ).filter(has_candidate)

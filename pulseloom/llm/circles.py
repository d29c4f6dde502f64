"""Compare the remaining near-duplicate candidates using exact bounds and alignments in size-bounded tiles.

Documents connected through shared buckets form a cluster (the ``circle`` column). Each cluster is processed once,
regardless of how many signatures its members share. Nearly every cluster fits in one tile. Larger clusters are split
into blocks that are compared pairwise, so cost is quadratic in cluster size while task memory stays bounded. Clusters
with many blocks are therefore split first using word bitmaps, without replicating any text. Each tile returns only
the links that connect two groups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.alignment import max_edit_distance, are_similar
from pulseloom.llm.arrays import (
    TokenizedTexts,
    split_words_ignore_case,
    occurrence_numbers,
    offsets_to_segment_ids,
)
from pulseloom.llm.linking import (
    LINK,
    to_link_table,
    find_connected_components,
    merge_component_roots,
    contract_to_stars,
)
from pulseloom.llm.word_bitmaps import build_word_bitmaps, find_candidates_in_tiles
from pulseloom.operators.hot_keys import attach
from pulseloom.runtime import broadcast_if_small, materialize_compact, get_parallelism

# Estimated per-document overhead in a tile, excluding the text.
_ROW_BYTES = 256
_TEXTS_AT_ONCE = 512
_ALIGNED_WORDS_AT_ONCE = 1 << 19
_COLUMNS_PER_WORD = 8

# Clusters over _FEW_BLOCKS blocks are split first. Each bitmap block covers _BLOCKS_AS_BITMAPS blocks of text.
_FEW_BLOCKS, _BLOCKS_AS_BITMAPS = 4, 32


def link_within_clusters(
    members: DataFrame, similarity: float, block_bytes: int
) -> DataFrame:
    """Return links between groups, given rows with ``doc_id``, ``group``, ``buckets`` and ``text``.

    ``members`` is scanned several times, so it should be cheap to read.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        return to_link_table(_find_tile_links(tile, similarity))

    members = _split_large_clusters(members, similarity, block_bytes)
    # Fix the partition count, because a tile's size understates its compute cost.
    tile_key = ["circle", "left", "right"]
    n_partitions = get_parallelism(members.sparkSession)
    return (
        deal_tiles(members, block_bytes)
        .repartition(n_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(link_tile, LINK)
    )


def deal_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Replicate each text to every tile that contains its ``block``.

    A tile is keyed by its cluster (``circle``) and its ``left`` and ``right`` blocks. If a cluster's largest group
    exceeds one block, it gets dedicated blocks, which don't need to be compared with each other.
    """
    return _replicate_to_block_pairs(
        members.select("doc_id", "text"), _assign_clusters(members), block_bytes
    )


def _split_large_clusters(
    members: DataFrame, similarity: float, block_bytes: int
) -> DataFrame:
    """In large clusters, keep only documents with a likely match, and rebucket them to connect only those matches."""
    is_large = F.col("weight") > _FEW_BLOCKS * block_bytes
    if members.agg(_estimated_bytes()).filter(is_large).isEmpty():
        return members
    assignments = _assign_clusters(members)
    cluster_sizes = assignments.groupBy("circle").agg(F.sum("weight").alias("weight"))
    large_clusters = materialize_compact(
        cluster_sizes.filter(is_large).select("circle")
    )
    if large_clusters.isEmpty():
        return members
    assignments = materialize_compact(
        attach(assignments, large_clusters, ["circle"], spread_by=["doc_id"])
    )
    ids = broadcast_if_small(assignments.select("doc_id"))
    bitmaps = build_word_bitmaps(
        members.join(ids, "doc_id", "left_semi").select("doc_id", "text"), similarity
    )
    candidates = materialize_compact(
        find_candidates_in_tiles(
            _replicate_to_block_pairs(
                bitmaps, assignments, _BLOCKS_AS_BITMAPS * block_bytes
            ),
            similarity,
        )
    )
    rebucketed = members.drop("buckets").join(broadcast_if_small(candidates), "doc_id")
    return materialize_compact(
        members.join(ids, "doc_id", "left_anti").unionByName(rebucketed)
    )


def _estimated_bytes() -> Column:
    return F.sum(F.octet_length("text") + _ROW_BYTES).alias("weight")


def _assign_clusters(members: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``group``, estimated bytes (``weight``) and cluster id (``circle``)."""
    clustered = (
        members.groupBy("doc_id", "group")
        .agg(_estimated_bytes())
        .join(_find_candidate_clusters(members), "doc_id", "left")
    )
    return materialize_compact(
        clustered.withColumn("circle", F.coalesce("circle", "doc_id"))
    )


def _replicate_to_block_pairs(
    df: DataFrame, assignments: DataFrame, block_bytes: int
) -> DataFrame:
    large_group_bytes = F.when(
        F.max("weight") > block_bytes, F.max("weight")
    ).otherwise(0)
    cluster_stats = (
        assignments.groupBy("circle", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("circle")
        .agg(
            F.count("*").alias("n_groups"),
            F.when(large_group_bytes > 0, F.max_by("group", "weight")).alias(
                "large_group"
            ),
            F.ceil(large_group_bytes / block_bytes).alias("n_large"),
            F.ceil((F.sum("weight") - large_group_bytes) / block_bytes).alias(
                "n_mixed"
            ),
        )
    )
    doc_hash = F.xxhash64("doc_id", "circle")
    n_mixed = F.col("n_mixed")
    in_large_group = F.col("group") == F.col("large_group")
    blocks = attach(
        assignments,
        materialize_compact(cluster_stats.filter("n_groups > 1")),
        ["circle"],
        spread_by=["doc_id"],
    ).select(
        "doc_id",
        "group",
        "circle",
        F.when(in_large_group, n_mixed + F.pmod(doc_hash, "n_large"))
        .otherwise(F.pmod(doc_hash, n_mixed))
        .alias("block"),
        (n_mixed + F.when(in_large_group, 0).otherwise(F.col("n_large"))).alias(
            "meets"
        ),
    )
    replicated = blocks.join(df, "doc_id").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1))
    )
    return replicated.withColumns(
        {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
    )


def _find_candidate_clusters(members: DataFrame) -> DataFrame:
    """Find connected components in the graph of document ids and their signatures.

    A collision between a signature and an id is harmless: two clusters are just processed as one.
    """

    def build_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].take(pc.list_parent_indices(batch["buckets"]))
            yield from to_link_table(
                contract_to_stars(
                    np.stack([ids.to_numpy(), batch["buckets"].flatten().to_numpy()])
                )
            ).to_batches()

    return find_connected_components(
        members.select("doc_id", "buckets").mapInArrow(build_links, LINK)
    ).toDF("doc_id", "circle")


def _find_tile_links(tile: pa.Table, similarity: float) -> np.ndarray:
    """Return a spanning forest of the groups linked by alignment, skipping pairs that are already connected."""
    tile = tile.take(
        np.argsort(
            np.diff(split_words_ignore_case(tile["text"]).offsets), kind="stable"
        )
    )
    words, (groups, group_indices) = split_words_ignore_case(tile["text"]), np.unique(
        tile["group"].to_numpy(), return_inverse=True
    )
    roots = np.arange(len(groups))
    sides = (
        group_indices
        if tile["left"][0] == tile["right"][0]
        else tile["block"].to_numpy()
    )
    for longer, shorter, max_length in _find_overlapping_pairs(
        words, sides, similarity
    ):
        batch_size = _ALIGNED_WORDS_AT_ONCE // max_length + 1
        while len(
            unlinked := np.flatnonzero(
                roots[group_indices[longer]] != roots[group_indices[shorter]]
            )
        ):
            batch = unlinked[:batch_size]
            remaining = unlinked[batch_size:]
            matches = batch[
                are_similar(words, longer[batch], shorter[batch], similarity)
            ]
            roots = merge_component_roots(
                roots, group_indices[longer[matches]], group_indices[shorter[matches]]
            )
            longer = longer[remaining]
            shorter = shorter[remaining]
    return np.stack([groups, groups[roots]])[:, groups != groups[roots]]


def _find_overlapping_pairs(
    words: TokenizedTexts, sides: np.ndarray, similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield pairs of texts from different sides that may share enough words. Texts must be sorted by length.

    Each word of the longer text that is missing from the shorter costs one edit. Shared words are counted by matrix
    multiplication, one batch of texts at a time. Frequent words get their own column. Rare words share columns,
    which can only overestimate the overlap.
    """
    text_ids, lengths = offsets_to_segment_ids(words.offsets), np.diff(words.offsets)
    occurrence_keys = words.codes.astype(np.uint64) << 32 | occurrence_numbers(
        words.codes, text_ids
    )
    _, key_indices, doc_freqs = np.unique(
        occurrence_keys, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[key_indices] > 1
    text_ids, ranks = (
        text_ids[is_shared],
        np.argsort(np.argsort(-doc_freqs))[key_indices[is_shared]],
    )
    min_overlap, batch_start = lengths - max_edit_distance(lengths, similarity), 0

    def get_matrix_indices(
        start: int, stop: int, n_columns: int
    ) -> tuple[np.ndarray, np.ndarray]:
        word_slice = slice(*np.searchsorted(text_ids, [start, stop]))
        half = n_columns // 2
        return text_ids[word_slice] - start, np.minimum(
            ranks[word_slice], half + ranks[word_slice] % half
        )

    while batch_start < len(lengths):
        stop = min(
            batch_start + _TEXTS_AT_ONCE,
            np.searchsorted(lengths, 1.25 * lengths[batch_start], "right"),
        )
        start, n_columns = (
            np.searchsorted(lengths, min_overlap[batch_start]),
            _COLUMNS_PER_WORD * lengths[stop - 1],
        )
        counts, present = (
            np.zeros((stop - begin, n_columns), np.float32)
            for begin in (batch_start, start)
        )
        np.add.at(counts, get_matrix_indices(batch_start, stop, n_columns), 1)
        present[get_matrix_indices(start, stop, n_columns)] = 1
        rows = np.arange(batch_start, stop)[:, None]
        cols = np.arange(start, stop)
        match_rows, match_cols = np.nonzero(
            (counts @ present.T >= min_overlap[rows])
            & (rows > cols)
            & (sides[rows] != sides[cols])
        )
        yield batch_start + match_rows, start + match_cols, lengths[stop - 1]
        batch_start = stop

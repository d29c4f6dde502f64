"""Find documents that share Order MinHash signatures. A bucket is the set of documents with a given signature."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pulseloom.llm.arrays import (
    matrix_to_list_array,
    split_words_ignore_case,
    lengths_to_offsets,
    collect_lists_by_key,
    mix_bits,
    slice_batches_by_bytes,
)
from pulseloom.llm.corpus import map_batches
from pulseloom.llm.order_minhash import OrderMinHash
from pulseloom.llm.thinning import flatten_buckets, group_into_batches
from pulseloom.operators.hot_keys import attach
from pulseloom.runtime import broadcast_if_small, materialize_compact, get_parallelism

# A signature is skewed if it occurs more than _CROWD times in a sample of about _SAMPLED_TEXTS texts.
_CROWD, _SAMPLED_TEXTS = 8, 2048
_SIGNATURES_PER_PART = 1 << 19

# Buckets up to this size are cheap to compare, even if the same pairs recur in other buckets.
_SMALL_BUCKET = 32

# Larger groups are salted into shards of about this size, which fill at most a quarter of a batch by default.
_GROUP_PIECE = 1024


def find_candidates(
    texts: DataFrame, n_texts: int, sketcher: OrderMinHash, min_shared: int
) -> DataFrame:
    """Return ``doc_id``, ``buckets`` and ``leader`` for each document with at least ``min_shared`` shared signatures.

    Buckets are sorted smallest first. ``leader`` is their most frequent leader other than the document itself, or null.
    """
    shared = F.sort_array(F.collect_set(F.struct("size", "signature"))).alias("shared")
    leader = F.mode(F.nullif("leader", "doc_id"), deterministic=True).alias("leader")
    # Repartition first: a document's rows are spread across tasks, so partial aggregation would only inflate the shuffle.
    by_document = (
        _find_bucket_members(texts, n_texts, sketcher)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(shared, leader)
    )
    candidates = by_document.filter(F.size("shared") >= min_shared)
    return candidates.select(
        "doc_id", F.col("shared.signature").alias("buckets"), "leader"
    )


def merge_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Merge large buckets whose members mostly overlap. Expects ``doc_id``, ``group`` and ``buckets`` columns.

    Similar texts share most of their signatures and would be compared again in every shared bucket. Buckets with
    the same largest group are merged if that group makes up at least half of each, or if merging does not increase
    the pair count. Documents that shared a bucket still do, so no candidate is lost. ``members`` is scanned several
    times, so it should be cheap to read.

    The more texts have a passage in common, the more buckets each one shares, whether they form one group or many.
    Each batch of groups therefore reports a bucket once, rather than once per member or group, and receives the
    mapping to merged bucket ids.
    """
    batches = _batch_by_group(members)
    group_counts = batches.applyInArrow(
        _count_group_members,
        "bucket long, group long, count long, size long, asker long",
    )
    group_counts = materialize_compact(group_counts)
    merged_id = F.min("bucket").over(Window.partitionBy("largest.group", "dominated"))
    large_buckets = materialize_compact(
        group_counts.groupBy("bucket", "group")
        .agg(F.sum("count").alias("count"), F.sum("size").alias("size"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.sum("size").alias("size"),
        )
        .filter(F.col("size") > _SMALL_BUCKET)
        .withColumn("dominated", 2 * F.col("largest.count") >= F.col("size"))
        .select("bucket", "size", "dominated", merged_id.alias("merged"))
    )
    if large_buckets.isEmpty():
        return members
    with_merged_ids = attach(
        group_counts,
        large_buckets.select("bucket", "merged"),
        ["bucket"],
        spread_by=["asker", "group"],
    )
    proposed_merges = materialize_compact(
        with_merged_ids.select("asker", "bucket", "merged").distinct()
    )
    merged_counts = batches.cogroup(proposed_merges.groupBy("asker")).applyInArrow(
        _count_merged_bucket_members, "merged long, count long"
    )
    accepted_merges = materialize_compact(
        large_buckets.groupBy("merged", "dominated")
        .agg(F.sum(F.pow("size", 2)).alias("pairs_before"))
        .join(
            merged_counts.groupBy("merged").agg(
                F.pow(F.sum("count"), 2).alias("pairs_after")
            ),
            "merged",
        )
        .filter("dominated OR pairs_after <= pairs_before")
        .select("merged")
    )
    bucket_mapping = attach(
        proposed_merges, accepted_merges, ["merged"], spread_by=["asker", "bucket"]
    )
    return batches.cogroup(bucket_mapping.groupBy("asker")).applyInArrow(
        _remap_buckets, members.schema.toNullable()
    )


def _batch_by_group(members: DataFrame) -> GroupedData:
    """Batch rows by group, salting large groups. ``piece`` holds the salt and is null for unsalted groups."""
    shard_counts = members.groupBy("group").agg(
        F.ceil(F.count("*") / _GROUP_PIECE).alias("n_pieces")
    )
    with_shard_counts = members.join(
        broadcast_if_small(materialize_compact(shard_counts.filter("n_pieces > 1"))),
        "group",
        "left",
    )
    salted = with_shard_counts.select(
        *members.columns, F.pmod(F.xxhash64("doc_id"), "n_pieces").alias("piece")
    )
    return group_into_batches(salted, F.size("buckets"), by=["group", "piece"])[0]


def _count_group_members(rows: pa.Table) -> pa.Table:
    """Count this batch's members per bucket and group, for the groups that could be the bucket's largest.

    These are all salted groups plus the largest unsalted group, which also represents the other unsalted ones.
    ``count`` is the group's own member count, and ``size`` is the total number of members the row represents.
    """
    buckets, row_indices = flatten_buckets(rows)
    buckets, groups, counts = _count_pair_occurrences(
        buckets, rows["group"].to_numpy()[row_indices]
    )
    is_salted = np.isin(
        groups, rows["group"].filter(rows["piece"].is_valid()).to_numpy()
    )
    order = np.lexsort((groups, counts, is_salted, buckets))
    is_selected = np.ones(len(buckets), bool)
    is_selected[:-1] = (buckets[order[1:]] != buckets[order[:-1]]) | is_salted[
        order[1:]
    ]
    selected = order[is_selected]
    sizes = np.diff(np.cumsum(counts[order])[is_selected], prepend=0)
    columns = [
        buckets[selected],
        groups[selected],
        counts[selected],
        sizes,
        pa.repeat(rows["bundle"][0], len(selected)),
    ]
    return pa.table(columns, ["bucket", "group", "count", "size", "asker"])


def _count_merged_bucket_members(rows: pa.Table, names: pa.Table) -> pa.Table:
    """Count the documents in this batch that each ``merged`` bucket would contain."""
    buckets, _ = flatten_buckets(_remap_buckets(rows, names))
    merged = buckets[np.isin(buckets, names["merged"].to_numpy())]
    return pa.table(list(np.unique(merged, return_counts=True)), ["merged", "count"])


def _remap_buckets(rows: pa.Table, names: pa.Table) -> pa.Table:
    """Apply the ``bucket`` to ``merged`` mapping in ``names`` and deduplicate each row's buckets."""
    buckets, row_indices = flatten_buckets(rows)
    merged = names["merged"].take(
        pc.index_in(buckets, names["bucket"].combine_chunks())
    )
    row_indices, buckets, _ = _count_pair_occurrences(
        row_indices, pc.coalesce(merged, buckets).to_numpy()
    )
    remapped = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_indices, minlength=rows.num_rows)), buckets
    )
    return rows.drop_columns(["bundle", "piece", "buckets"]).append_column(
        "buckets", remapped
    )


def _count_pair_occurrences(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return the left values, right values and counts of the distinct pairs, in sorted order."""
    order = np.lexsort((right, left))
    is_first = np.ones(len(left), bool)
    left, right = left[order], right[order]
    is_first[1:] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    return [
        left[is_first],
        right[is_first],
        np.diff(np.flatnonzero(is_first), append=len(left)),
    ]


def _find_bucket_members(
    texts: DataFrame, n_texts: int, sketcher: OrderMinHash
) -> DataFrame:
    """Return one row per document and shared signature, with the bucket's ``size`` and ``leader``.

    Most signatures are unique, so all are packed into arrays, shuffled once and counted per partition. Skewed
    buckets are salted across all partitions instead, and take their size and leader from the sample.
    """
    skewed_buckets = _find_skewed_buckets(texts, n_texts, sketcher)
    n_partitions = max(
        get_parallelism(texts.sparkSession),
        n_texts * sketcher.n_signatures // _SIGNATURES_PER_PART,
    )

    def sketch_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, 4 << 20):
            signatures = _compute_signatures(batch, sketcher).ravel()
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sketcher.n_signatures)
            salts = mix_bits(doc_ids.view(np.uint64)) * pc.is_in(
                signatures, skewed_buckets["signature"]
            ).to_numpy(False)
            partition_ids = (
                np.where(salts > 0, salts, signatures.view(np.uint64)) % n_partitions
            )
            yield pa.record_batch(
                collect_lists_by_key(partition_ids, signatures, doc_ids),
                ["part", "signatures", "doc_ids"],
            )

    def find_shared_signatures(partition: pa.Table) -> pa.Table:
        signatures, doc_ids = (
            pc.list_flatten(partition[name]).to_numpy()
            for name in ("signatures", "doc_ids")
        )
        distinct, buckets, sizes = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        leaders = np.full(len(distinct), doc_ids.max())
        np.minimum.at(leaders, buckets, doc_ids)
        local_skewed = skewed_buckets.filter(
            pc.is_in(skewed_buckets["signature"], pa.array(distinct))
        )
        skewed_indices = np.searchsorted(distinct, local_skewed["signature"].to_numpy())
        sizes[skewed_indices], leaders[skewed_indices] = (
            local_skewed["size"].to_numpy(),
            local_skewed["leader"].to_numpy(),
        )
        is_shared = sizes[buckets] > 1
        columns = [
            doc_ids[is_shared],
            signatures[is_shared],
            sizes[buckets[is_shared]],
            leaders[buckets[is_shared]],
        ]
        return pa.table(columns, ["doc_id", "signature", "size", "leader"])

    packed = map_batches(
        texts,
        sketch_and_partition,
        "part long, signatures array<long>, doc_ids array<long>",
    )
    return packed.groupBy("part").applyInArrow(
        find_shared_signatures, "doc_id long, signature long, size long, leader long"
    )


def _find_skewed_buckets(
    texts: DataFrame, n_texts: int, sketcher: OrderMinHash
) -> pa.Table:
    """Return the ``signature``, estimated ``size`` and ``leader`` of buckets that are too large for one task.

    Sizes only order the buckets and leaders are only an initial guess, so sampling never changes which documents
    are compared. The shortest text is the leader because it has the least content beyond what the members share.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            columns = [
                batch["doc_id"],
                pc.binary_length(batch["text"]),
                matrix_to_list_array(_compute_signatures(batch, sketcher)),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "signatures"])

    stride = n_texts // _SAMPLED_TEXTS + 1
    sample = texts.filter(F.pmod(F.xxhash64("doc_id", "text"), stride) == 0)
    return (
        map_batches(
            sample, sketch_batches, "doc_id long, n_bytes int, signatures array<long>"
        )
        .withColumn("signature", F.explode("signatures"))
        .groupBy("signature")
        .agg(
            (F.count("*") * stride).alias("size"),
            F.min(F.struct("n_bytes", "doc_id"))["doc_id"].alias("leader"),
        )
        .filter(F.col("size") > _CROWD * stride)
        .toArrow()
    )


def _compute_signatures(batch: pa.RecordBatch, sketcher: OrderMinHash) -> np.ndarray:
    return np.concatenate(
        [
            sketcher.sketch(split_words_ignore_case(rows["text"]))
            for rows in slice_batches_by_bytes([batch], 1 << 20)
        ]
    )

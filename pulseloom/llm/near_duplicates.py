"""Find near-duplicate documents by word edit distance, using Order MinHash and banded alignment.

Two documents are candidates if their sketches share ``min_shared`` signatures, and are linked if alignment
confirms their similarity. Duplicate classes are the connected components of those links. Every candidate pair
is covered without enumerating all pairs or capping bucket sizes. Each stage reduces the input to the next:

1. Sketch only one copy of each text, and fetch a text only if it may share enough signatures with another document.
2. Align each document with the most frequent leader of its buckets. This resolves a near-duplicate group of any
   size with one alignment per member.
3. Use exact hash-based filters to prune documents that can't match any other group, such as those that only
   share a passage with it. See ``word_bitmaps`` and ``thinning``.
4. Compare the remaining candidates within clusters. See ``circles``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.alignment import are_similar
from pulseloom.llm.arrays import split_words_ignore_case, slice_batches_by_bytes
from pulseloom.llm.circles import link_within_clusters
from pulseloom.llm.corpus import (
    select_texts_with_ids,
    map_batches,
    deduplicate_by_doc_id,
    exclude_documents,
)
from pulseloom.llm.linking import LINK, find_connected_components
from pulseloom.llm.order_minhash import OrderMinHash
from pulseloom.llm.signature_buckets import find_candidates, merge_overlapping_buckets
from pulseloom.llm.thinning import (
    keep_cross_group_buckets,
    apply_prefix_filter,
    filter_by_ngram_overlap,
)
from pulseloom.llm.word_bitmaps import filter_candidate_members
from pulseloom.operators.hot_keys import look_up, with_group_aggregates
from pulseloom.runtime import broadcast_if_small, materialize_compact


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Settings for near-duplicate detection.

    similarity: minimum value of 1 - edits / words in the longer text. Case and whitespace differences are ignored.
    min_shared: minimum number of signatures a candidate pair must share. With the default sketch, a pair with
        randomly distributed edits is missed about once in 10 ** 5 at an edit similarity of 0.8, and far less often
        above that. With edits placed to break the most shingles, the rate is up to 1 in 1200. A lower
        ``similarity`` needs more signatures in the sketch.
    block_bytes: approximate size of each of a tile's two blocks. Affects cost only, never recall.
    """

    similarity: float = 0.8
    sketcher: OrderMinHash = OrderMinHash()
    min_shared: int = 2
    block_bytes: int = 1 << 20


def find_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the smallest id in its class) and a ``kept`` flag.

    Null, empty and blank texts form one class. Texts are never truncated for sketching or alignment.
    Rows with the same id are treated as one document, which matches if any of its texts does. Rows with a null
    id are dropped, other columns are ignored regardless of name, and empty input returns no rows.
    """
    texts = select_texts_with_ids(docs)
    hashed_texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = materialize_compact(hashed_texts.select("doc_id", "digest"))
    with_parents = with_group_aggregates(
        digests, ["digest"], {"parent": (F.min, "doc_id")}, spread_by=["doc_id"]
    )
    exact_duplicates = materialize_compact(with_parents.filter("doc_id > parent"))

    n_texts, n_ids = digests.agg(F.count("*"), F.count_distinct("doc_id")).first()
    candidates = find_candidates(
        _exclude_exact_duplicates(hashed_texts, exact_duplicates),
        n_texts,
        config.sketcher,
        config.min_shared,
    )
    candidates = materialize_compact(
        apply_prefix_filter(materialize_compact(candidates), config.min_shared)
    )
    candidate_texts = _filter_texts_by_id(candidates, texts)
    candidate_texts = materialize_compact(
        candidate_texts if n_ids == n_texts else candidate_texts.distinct()
    )
    links = _link_candidates(candidates, candidate_texts, config).union(
        exact_duplicates.select("doc_id", "parent")
    )
    return (
        digests.select("doc_id")
        .distinct()
        .join(
            find_connected_components(links).withColumnRenamed("node", "doc_id"),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            F.coalesce("parent", "doc_id").alias("class_id"),
            F.col("parent").isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one document per duplicate class, with all its columns. Rows with a null id are preserved."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, find_near_duplicates(docs, config).filter(~F.col("kept"))
    )


def _exclude_exact_duplicates(
    hashed_texts: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Drop the texts listed in ``duplicates``. A short hash distinguishes different texts with the same id."""
    variant = F.hash("digest").alias("variant")
    excluded_keys = broadcast_if_small(duplicates.select("doc_id", variant))
    return (
        hashed_texts.select("doc_id", "text", variant)
        .join(excluded_keys, excluded_keys.columns, "left_anti")
        .drop("variant")
    )


def _filter_texts_by_id(
    ids: DataFrame, texts: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep only the texts referenced by ``ids``, so that later joins don't shuffle the rest."""
    return texts.join(
        broadcast_if_small(ids.select(F.col(id_column).alias("doc_id"))),
        "doc_id",
        "left_semi",
    )


def _link_candidates(
    candidates: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    groups = find_connected_components(
        _link_to_leaders(candidates, texts, config.similarity)
    )
    grouped = candidates.join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    members = materialize_compact(
        grouped.select(
            "doc_id", F.coalesce("parent", "doc_id").alias("group"), "buckets"
        )
    )
    cross_group = materialize_compact(keep_cross_group_buckets(members))
    merged = merge_overlapping_buckets(cross_group)
    filtered = materialize_compact(
        filter_candidate_members(
            merged, _filter_texts_by_id(cross_group, texts), config.similarity
        )
    )
    unresolved = materialize_compact(
        filtered.join(_filter_texts_by_id(filtered, texts), "doc_id")
    )
    return groups.union(
        link_within_clusters(
            _prune_candidates(unresolved, config), config.similarity, config.block_bytes
        )
    )


def _link_to_leaders(
    candidates: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in slice_batches_by_bytes(batches, columns=("text", "parent_text")):
            words = split_words_ignore_case(
                pa.concat_arrays([pairs["text"], pairs["parent_text"]])
            )
            indices = np.arange(pairs.num_rows)
            yield pairs.select(["node", "parent"]).filter(
                are_similar(words, indices, indices + len(indices), similarity)
            )

    pairs = (
        candidates.filter(F.col("leader").isNotNull())
        .select("doc_id", "leader")
        .toDF("node", "parent")
    )
    leaders = _filter_texts_by_id(
        pairs.select("parent").distinct(), texts, "parent"
    ).toDF("parent", "parent_text")
    with_texts = look_up(pairs, leaders, ["parent"], spread_by=["node"])
    return map_batches(
        with_texts.join(
            _filter_texts_by_id(pairs, texts, "node").toDF("node", "text"), "node"
        ),
        verify_pairs,
        LINK,
    )


def _prune_candidates(members: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Repeat the n-gram overlap filter while the texts exceed one block and each pass at least halves their size.

    Removing a text leaves fewer n-grams for the others to match, so another pass may prune more.
    """
    previous_bytes = float("inf")
    while (
        config.block_bytes
        < (n_bytes := _total_text_bytes(members))
        <= previous_bytes / 2
    ):
        members = materialize_compact(
            filter_by_ngram_overlap(members, config.similarity)
        )
        previous_bytes = n_bytes
    return members


def _total_text_bytes(members: DataFrame) -> int:
    return members.agg(F.sum(F.octet_length("text"))).first()[0] or 0

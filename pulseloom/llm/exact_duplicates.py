"""Collision-free exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give each distinct block a unique integer content id
(the ``name`` column). Adjacent ids are then paired and assigned new ids in the same way, level by level, until
each document is reduced to a single id: its identity. The text is shuffled only once. Each later level has about
half as many rows as the previous one, with only a few numbers per row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.corpus import (
    select_texts_with_ids,
    map_batches,
    deduplicate_by_doc_id,
    exclude_documents,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.hot_keys import with_group_aggregates
from pulseloom.runtime import materialize

BLOCK_BYTES = 4096

# ``variant``, the text's SHA-256, is only used to distinguish different texts with the same id.
_PLACE = ("doc_id", "variant", "position")
_NODE = "doc_id long, variant binary, n_blocks long, position long"

# Contents are sorted within hash buckets (``shelf``). The hash selects the bucket but never determines equality.
_SHELVES = 1 << 20
_MAX_LEVELS = 64


def normalise_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips single spaces, which need no change."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def assign_text_identities(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign each ``doc_id`` an integer ``identity``, shared if and only if the normalised texts are equal.

    Identities depend only on the set of texts, not on ids, order or partitioning. ``variant`` is the text's SHA-256.
    """
    levels = [materialize(_assign_content_ids(_split_into_blocks(docs, block_bytes)))]
    max_blocks = levels[0].agg(F.max("n_blocks")).first()[0] or 1
    while 1 << (len(levels) - 1) < max_blocks:
        levels.append(
            materialize(
                _assign_content_ids(
                    _pair_adjacent_nodes(levels[-1].filter("n_blocks > 1"))
                )
            )
        )
    roots = (
        nodes.filter("n_blocks = 1").select(
            "doc_id", "variant", (F.col("name") * _MAX_LEVELS + level).alias("identity")
        )
        for level, nodes in enumerate(levels)
    )
    return union_all(roots).distinct()


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the smallest id with the same text), ``group_size`` and ``kept`` per document.

    ``text_sha256`` is the hash of the normalised text. It is for matching other corpora, not for testing equality here.

    Null and empty texts are equal to each other, but not to a space. Texts are never truncated. Duplicate rows
    count once, and an id with several distinct texts gets one row per text. Rows with a null id are dropped,
    other columns are ignored regardless of name, and empty input returns no rows.
    """
    identities = materialize(assign_text_identities(docs, block_bytes))
    aggregates = {"keep_id": (F.min, "doc_id"), "group_size": (F.sum, F.lit(1))}
    return with_group_aggregates(
        identities, ["identity"], aggregates, spread_by=["doc_id"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("variant")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row, with all columns, for each document that ``find_exact_duplicates`` keeps.

    Rows with a null id are preserved.
    """
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, find_exact_duplicates(docs, block_bytes).filter(~F.col("kept"))
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one node per block, with the block's bytes as ``content``. An empty text produces one empty block."""
    texts = select_texts_with_ids(docs).select(
        "doc_id",
        F.explode(F.array(normalise_whitespace("text").cast("binary"))).alias("data"),
    )
    n_blocks = F.greatest(F.ceil(F.length("data") / block_bytes), F.lit(1))
    blocks = F.transform(
        F.sequence(F.lit(0), n_blocks.cast("int") - 1),
        lambda n: F.substring("data", n * block_bytes + 1, block_bytes),
    )
    split_texts = texts.select(
        "doc_id",
        F.unhex(F.sha2("data", 256)).alias("variant"),
        n_blocks.alias("n_blocks"),
        blocks.alias("blocks"),
    )
    nodes = split_texts.select(
        "doc_id",
        "variant",
        "n_blocks",
        F.posexplode_outer("blocks").alias("position", "content"),
    )
    return nodes.withColumn("position", F.col("position").cast("long"))


def _pair_adjacent_nodes(nodes: DataFrame) -> DataFrame:
    """Build the next level by concatenating adjacent content ids in pairs. An unpaired last id is used on its own."""
    left, right = (
        F.max(F.when(F.col("position") % 2 == side, F.col("name"))) for side in (0, 1)
    )
    grouped = nodes.groupBy(
        "doc_id",
        "variant",
        F.expr("(n_blocks + 1) DIV 2").alias("n_blocks"),
        F.expr("position DIV 2").alias("pair"),
    )
    pairs = grouped.agg(F.concat_ws(" ", left, right).cast("binary").alias("content"))
    return pairs.withColumnRenamed("pair", "position")


def _assign_content_ids(nodes: DataFrame) -> DataFrame:
    """Replace each node's content with an id (``name``) built from its hash bucket and its dense rank in that bucket.

    Content can be heavily skewed, so each task sends only one representative (``delegate``) per value to the
    bucket, and its other nodes get their id from that representative. The initial sort also makes the choice of
    representatives deterministic across task retries.
    """
    sorted_nodes = nodes.sortWithinPartitions("content", *_PLACE)
    representative_field = (
        "delegate struct<doc_id: long, variant: binary, position: long>"
    )
    with_representatives = map_batches(
        sorted_nodes,
        _choose_representatives,
        f"{_NODE}, content binary, {representative_field}",
    )
    bucket_hash = F.when(F.col("content").isNull(), F.xxhash64(*_PLACE)).otherwise(
        F.xxhash64("content")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("shelf").orderBy(F.asc_nulls_last("content"))
    )
    content_id = F.when(
        F.col("content").isNotNull(), rank.cast("long") * _SHELVES + F.col("shelf")
    )
    bucketed = with_representatives.withColumn(
        "shelf", F.pmod(bucket_hash, _SHELVES)
    ).withColumn("name", content_id)
    return bucketed.select(
        *_PLACE,
        "n_blocks",
        F.max("name").over(Window.partitionBy("delegate")).alias("name"),
    )


def _choose_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Point each node to the first node with the same content, and null out repeated content. Input must be sorted."""
    last_representative = []
    for batch in batches:
        nodes = pa.concat_batches([*last_representative, batch])
        content = nodes["content"]
        row_indices = np.arange(nodes.num_rows)
        is_duplicate = np.concatenate(
            [[False], pc.equal(content[1:], content[:-1]).to_numpy(False)]
        )
        first_indices = np.maximum.accumulate(np.where(is_duplicate, 0, row_indices))
        masked = nodes.drop_columns("content").append_column(
            "content", content.take(pa.array(row_indices, mask=is_duplicate))
        )
        representatives = nodes.select(_PLACE).take(first_indices).to_struct_array()
        yield masked.append_column("delegate", representatives).slice(
            len(last_representative)
        )
        last_representative = [nodes.take(first_indices[-1:])]

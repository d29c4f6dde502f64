"""Cluster documents whose SimHash fingerprints (Charikar, 2002) differ in few bits, using multi-index hashing.

If two fingerprints are within Hamming distance r, one of their two halves is within r // 2 (Norouzi,
Punjani and Fleet, 2012). Each half is therefore indexed, each fingerprint probes the small Hamming ball
around its own halves, and the resulting candidates are verified on all 64 bits. The search is exact.

Fingerprints are deduplicated before the search. An index cell that is still oversized is not compared
pairwise: its members are re-indexed on the two halves of their remaining bits. This bounds the work per
fingerprint, and each task returns a spanning forest of its links rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.corpus import (
    select_texts_with_ids,
    map_batches,
    deduplicate_by_doc_id,
    exclude_documents,
)
from pulseloom.llm.linking import (
    LINK,
    to_link_table,
    find_connected_components,
    contract_to_stars,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.hot_keys import attach, look_up, with_group_aggregates
from pulseloom.runtime import materialize, get_parallelism

# Segment width in bits for the top-level index, then for each level that splits oversized cells.
_SEGMENT_BITS = (32, 16, 8, 4)
_ENTRIES_PER_PARTITION = 1 << 19
_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashConfig:
    """Fingerprinting settings and the maximum Hamming distance between linked fingerprints.

    max_cell: cells with more entries than this are split. Affects performance only, never the result.
    """

    shingle_words: int = 3
    seed: int = 42
    max_distance: int = 3
    max_cell: int = 4096

    def fingerprint(self, text: bytes) -> int:
        """Return the bitwise majority of the shingles' XXH64 hashes as a signed integer. Case folding is ASCII-only."""
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(words[n:] for n in range(min(self.shingle_words, len(words)))),
                strict=False,
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(self.seed)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def find_similar(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Texts are never truncated. A text with fewer words than a shingle is treated as one shingle. Null, empty
    and blank texts get fingerprint 0, which is linked like any other, and tied bits resolve to 0. Rows are not
    deduplicated, so duplicates also appear in the result. Rows with a null id are dropped, extra columns are
    ignored regardless of name, and empty input gives an empty result.
    """
    fingerprints = materialize(fingerprint_texts(docs, simhash))
    return _assign_component_ids(
        fingerprints,
        link_fingerprints(
            materialize(fingerprints.select("fingerprint").distinct()), simhash
        ),
    )


def extend_similar(
    previous_result: DataFrame,
    docs: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
) -> DataFrame:
    """Incrementally add documents to a ``find_similar`` result built with the same config, matching a full recompute.

    The previous texts are not needed. Existing fingerprints keep their links and are indexed without probing,
    so each costs two index entries instead of a Hamming ball. A new document can merge components or lower a
    component's id.

    Edge cases in ``docs`` are handled as in ``find_similar``, and either input may be empty. If a duplicate
    id was the minimum of two previous components, they are treated as one.
    """
    existing = previous_result.select("doc_id", "fingerprint", "component_id")
    fingerprints = materialize(union_all([existing, fingerprint_texts(docs, simhash)]))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("component_id").alias("component_id")
        )
    )
    is_new = F.col("component_id").isNull()
    parent_agg = {"parent": (F.min, "fingerprint")}
    with_parents = with_group_aggregates(
        distinct_fingerprints.filter(~is_new),
        ["component_id"],
        parent_agg,
        spread_by=["fingerprint"],
    )
    existing_links = with_parents.filter("fingerprint <> parent").select(
        "fingerprint", "parent"
    )
    return _assign_component_ids(
        fingerprints.drop("component_id"),
        link_fingerprints(distinct_fingerprints, simhash, is_new).union(existing_links),
    )


def drop_similar(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Drop near-duplicates, keeping one full row for each component's minimum id. Rows with a null id are kept."""
    docs = deduplicate_by_doc_id(docs)
    return exclude_documents(
        docs, find_similar(docs, simhash).filter("doc_id <> component_id")
    )


def fingerprint_texts(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit ``fingerprint`` of each row with a non-null id. No text is shuffled."""

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                [simhash.fingerprint(text.as_py()) for text in batch["text"]],
                pa.int64(),
            )
            yield pa.record_batch(
                [batch["doc_id"], fingerprints], ["doc_id", "fingerprint"]
            )

    encoded = select_texts_with_ids(docs).withColumn(
        "text", F.col("text").cast("binary")
    )
    return map_batches(encoded, hash_texts, "doc_id long, fingerprint long")


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    simhash: SimHashConfig = SimHashConfig(),
    is_new: Column | None = None,
) -> DataFrame:
    """Return (``node``, ``parent``) links that connect two fingerprints if and only if a chain of near matches does.

    If ``is_new`` is given, only new fingerprints probe the index, so near pairs of existing ones may stay unlinked.
    """
    probe_all = is_new is None
    radius = simhash.max_distance // 2
    links = []
    members = distinct_fingerprints.select(
        "fingerprint", (F.lit(True) if probe_all else is_new).alias("searches")
    )
    members = members.withColumns({"cell": F.lit(0), "open_from": F.lit(0)})
    for n_bits in _SEGMENT_BITS:
        n_entries = members.count() * len(_hamming_ball_masks(n_bits, radius))
        n_partitions = max(
            get_parallelism(distinct_fingerprints.sparkSession),
            n_entries // _ENTRIES_PER_PARTITION,
        )
        entries = _build_index_and_probe_entries(
            members.repartition(n_partitions, "fingerprint"), n_bits, radius, probe_all
        )
        oversized_cells = materialize(
            entries.groupBy("cell").count().filter(F.col("count") > simhash.max_cell)
        )
        if n_bits == _SEGMENT_BITS[-1] or oversized_cells.isEmpty():
            links.append(
                _verify_candidates(entries, n_partitions, simhash.max_distance)
            )
            break
        with_counts = attach(
            entries, oversized_cells, ["cell"], spread_by=["fingerprint"], how="left"
        )
        links.append(
            _verify_candidates(
                with_counts.filter("count IS NULL"), n_partitions, simhash.max_distance
            )
        )
        members = materialize(
            with_counts.filter("count IS NOT NULL").select(*members.columns)
        )
    return union_all(links)


def _assign_component_ids(fingerprints: DataFrame, links: DataFrame) -> DataFrame:
    components = find_connected_components(links).withColumnRenamed(
        "node", "fingerprint"
    )
    with_parents = look_up(
        fingerprints, components, ["fingerprint"], spread_by=["doc_id"], how="left"
    )
    with_parents = materialize(
        with_parents.withColumn("parent", F.coalesce("parent", "fingerprint"))
    )
    with_component_ids = with_group_aggregates(
        with_parents,
        ["parent"],
        {"component_id": (F.min, "doc_id")},
        spread_by=["doc_id"],
    )
    return with_component_ids.select("doc_id", "fingerprint", "component_id")


def _hamming_ball_masks(n_bits: int, radius: int) -> list[int]:
    """Return all XOR masks that flip at most ``radius`` of ``n_bits`` bits."""
    return [
        sum(1 << bit for bit in bits)
        for n in range(radius + 1)
        for bits in combinations(range(n_bits), n)
    ]


def _build_index_and_probe_entries(
    members: DataFrame, n_bits: int, radius: int, probe_all: bool
) -> DataFrame:
    """Split each member's remaining bits into two segments and emit an index entry (``filed``) for each.

    Members with ``searches`` set also probe the Hamming ball around each segment. With ``probe_all``, only the
    larger of two segments needs to find the smaller, which halves the number of probes.
    """
    halves = members.withColumn("half", F.explode(F.lit([0, 1])))
    segment = F.expr(
        f"shiftrightunsigned(fingerprint, open_from + half * {n_bits}) & {(1 << n_bits) - 1}"
    )
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in _hamming_ball_masks(n_bits, radius))
    )
    row_masks = F.when(F.col("searches"), masks).otherwise(F.lit([0]))
    probes = halves.withColumn("segment", segment).withColumn(
        "flip", F.explode(row_masks)
    )
    probe_key = F.col("segment").bitwiseXOR(F.col("flip"))
    return (
        probes.filter(probe_key <= F.col("segment")) if probe_all else probes
    ).select(
        "fingerprint",
        "searches",
        F.xxhash64("cell", "half", probe_key).alias("cell"),
        (F.col("open_from") + (1 - F.col("half")) * n_bits).alias("open_from"),
        (F.col("flip") == 0).alias("filed"),
    )


def _verify_candidates(
    entries: DataFrame, n_partitions: int, max_distance: int
) -> DataFrame:
    """Compare each probe with the fingerprints indexed in its cell and link those within ``max_distance`` on all bits."""

    def probe_partition(partition: pa.Table) -> pa.Table:
        index = partition.filter(partition["filed"]).sort_by("cell")
        cells = index["cell"].to_numpy()
        indexed = index["fingerprint"].to_numpy()
        probes = partition["fingerprint"].to_numpy()
        positions, ends = (
            np.searchsorted(cells, partition["cell"].to_numpy(), side)
            for side in ("left", "right")
        )
        links = [np.empty((2, 0), np.int64)]
        n_new_links = 0
        while (is_active := positions < ends).any():
            probes = probes[is_active]
            positions = positions[is_active]
            ends = ends[is_active]
            distances = np.bitwise_count((probes ^ indexed[positions]).view(np.uint64))
            is_match = (distances > 0) & (distances <= max_distance)
            links.append(np.stack([probes[is_match], indexed[positions[is_match]]]))
            positions = positions + 1
            n_new_links = n_new_links + is_match.sum()
            if n_new_links > _ENTRIES_PER_PARTITION:
                links = [contract_to_stars(np.hstack(links))]
                n_new_links = 0
        return to_link_table(contract_to_stars(np.hstack(links)))

    return (
        entries.select("cell", "fingerprint", "filed")
        .groupBy(F.pmod("cell", n_partitions))
        .applyInArrow(probe_partition, LINK)
    )

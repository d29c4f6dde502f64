"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

Vectors are split by dimension into slices, so a score is the sum of one partial score per slice.

1. Each slice selects its top rows per query. The k-th best total score among these candidates is a safe cutoff.
2. The cutoffs are broadcast. A row can reach a cutoff only if one of its partial scores is at least
   cutoff / n_slices, so only those entries are collected.
3. The remaining partial scores of these rows are looked up, and rows that reach the cutoff are ranked.

The search passes don't shuffle the corpus. Queries and cutoffs are broadcast in size-bounded blocks, and in
each pass a task returns at most k entries per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.corpus import select_finite_embeddings
from pulseloom.operators.frames import union_all
from pulseloom.runtime import MAX_BROADCAST_BYTES, materialize

_QUERIES_PER_BATCH = 256
_INT64_INFO = np.iinfo(np.int64)

# Maps a batch of queries and one slice's partial scores to a boolean mask of that slice's candidates.
CandidateSelector = Callable[[pa.Table, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TilingConfig:
    """Tuning parameters that control how the search is tiled. They don't affect the result.

    list_depth: rows each slice selects per query and block in phase 1. Higher values give a tighter cutoff.
    block_queries: approximate number of queries per broadcast, reduced if needed to fit the broadcast size limit.
    """

    n_slices: int = 2
    list_depth: int = 64
    block_queries: int = 1 << 16
    block_rows: int = 8192


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Elements are integer-valued doubles of any magnitude. Rows are dropped only if the id is null, or the
    vector is null or contains a null, NaN or infinity.
    """

    def scale_and_floor(x: Column) -> Column:
        return F.when(F.abs(x * scale) < 2.0**53, F.floor(x * scale)).otherwise(
            x * scale
        )

    valid_df = select_finite_embeddings(embeddings).filter(F.col("vec_id").isNotNull())
    return valid_df.select(
        "vec_id", F.transform("embedding", scale_and_floor).alias("vector")
    )


def search_top_k(
    queries: DataFrame, corpus: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for up to k best matches per query.

    Both inputs must be in the format returned by ``quantise``; other columns are ignored. Rows with the query's
    own id are excluded, and ties are broken by the smaller id. Shorter vectors are zero-padded. Duplicate ids
    are resolved by keeping the lexicographically smallest vector. If either input is empty, so is the result.
    Scores are exact at any magnitude; an error is raised only if a score in the result overflows 64 bits.
    """
    queries, corpus = materialize(_deduplicate_by_vec_id(queries)), materialize(
        _deduplicate_by_vec_id(corpus)
    )
    n_queries, n_dims = queries.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    n_blocks = (
        n_queries
        // min(tiling.block_queries, MAX_BROADCAST_BYTES // (8 * n_dims + 32) + 1)
        + 1
    )
    blocks = (
        queries.filter(F.pmod(F.xxhash64("vec_id"), n_blocks) == block).toArrow()
        for block in range(n_blocks)
    )
    results = union_all(
        _search_block(block, corpus, k, n_dims, tiling) for block in blocks
    )
    error_message = F.format_string(
        "the score of %s for query %s doesn't fit 64 bits", "vec_id", "query_id"
    )
    score = F.when(F.col("clipped") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return results.select("query_id", "rank", "vec_id", score.alias("score"))


def _deduplicate_by_vec_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _search_block(
    queries: pa.Table, corpus: DataFrame, k: int, n_dims: int, tiling: TilingConfig
) -> DataFrame:
    candidates = _rank_candidates(
        queries,
        corpus,
        k,
        n_dims,
        tiling,
        partial(_select_slice_top_rows, max(k + 1, tiling.list_depth)),
    )
    cutoffs = (
        candidates.groupBy("query_id").agg(F.min("score").alias("cutoff")).toArrow()
    )
    with_cutoffs = queries.take(
        pc.index_in(cutoffs["query_id"], queries["vec_id"].combine_chunks())
    )
    with_cutoffs = with_cutoffs.append_column("cutoff", cutoffs["cutoff"])
    return _rank_candidates(
        with_cutoffs,
        corpus,
        k,
        n_dims,
        tiling,
        partial(_select_by_slice_cutoff, tiling.n_slices),
    )


def _select_slice_top_rows(depth: int, _: pa.Table, scores: np.ndarray) -> np.ndarray:
    """Select the top ``depth`` rows per query. Ties are broken arbitrarily, which still gives a valid cutoff."""
    n_excluded = max(scores.shape[1] - depth, 0)
    mask = np.zeros(scores.shape, bool)
    np.put_along_axis(
        mask, np.argpartition(scores, n_excluded, axis=1)[:, n_excluded:], True, axis=1
    )
    return mask


def _select_by_slice_cutoff(
    n_slices: int, queries: pa.Table, scores: np.ndarray
) -> np.ndarray:
    """Select entries scoring at least ``cutoff // n_slices``, or all if the cutoff was clipped to the int64 minimum."""
    cutoffs = queries["cutoff"].to_numpy()[:, None]
    return (scores >= cutoffs // n_slices) | (cutoffs == _INT64_INFO.min)


def _rank_candidates(
    queries: pa.Table,
    corpus: DataFrame,
    k: int,
    n_dims: int,
    tiling: TilingConfig,
    selector: CandidateSelector,
) -> DataFrame:
    """Broadcast a block of queries and rank each query's top k among the rows selected by any slice."""
    broadcast_queries = corpus.sparkSession.sparkContext.broadcast(queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_batches = list(_slice_rows(broadcast_queries.value, _QUERIES_PER_BATCH))
        top_k = [np.zeros((4, 0), np.int64) for _ in query_batches]
        for block in (
            block
            for batch in batches
            for block in _slice_rows(batch, tiling.block_rows)
        ):
            ids = block["vec_id"].to_numpy()
            vectors = _as_matrix(block["vector"], n_dims)
            for i, query_batch in enumerate(query_batches):
                partials = _compute_partial_scores(
                    _as_matrix(query_batch["vector"], n_dims), vectors, tiling.n_slices
                )
                top_k[i] = _top_k_per_query(
                    np.hstack(
                        [
                            top_k[i],
                            _score_candidates(query_batch, ids, partials, selector),
                        ]
                    ),
                    k,
                )
        yield from (
            pa.record_batch(list(entries), ["query_id", "vec_id", "score", "clipped"])
            for entries in top_k
        )

    candidates = corpus.mapInArrow(
        search_partition, "query_id long, vec_id long, score long, clipped long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = materialize(candidates.withColumn("rank", rank).filter(F.col("rank") <= k))
    broadcast_queries.destroy()
    return ranked


def _score_candidates(
    queries: pa.Table,
    ids: np.ndarray,
    partials: list[np.ndarray],
    selector: CandidateSelector,
) -> np.ndarray:
    """Return the query id, vector id, total score and overflow flag (1 if clipped to int64) of each selected pair."""
    query_ids = queries["vec_id"].to_numpy()
    mask = np.logical_or.reduce([selector(queries, scores) for scores in partials])
    query_idx, row_idx = np.nonzero(mask & (query_ids[:, None] != ids))
    exact_scores = sum(scores[query_idx, row_idx] for scores in partials)
    scores = exact_scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    entries = np.stack(
        [query_ids[query_idx], ids[row_idx], scores, scores != exact_scores]
    )
    return (
        entries[:, scores >= queries["cutoff"].to_numpy()[query_idx]]
        if "cutoff" in queries.schema.names
        else entries
    )


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    query_ids, ids, scores, _ = entries
    ranked = entries[:, np.lexsort([ids, ~scores, query_ids])]
    return ranked[:, np.arange(len(ids)) - np.searchsorted(ranked[0], ranked[0]) < k]


def _compute_partial_scores(
    queries: np.ndarray, vectors: np.ndarray, n_slices: int
) -> list[np.ndarray]:
    """Return one partial score matrix per slice.

    Matrix multiplication is much faster on doubles than on integers, and is exact as long as no sum exceeds 53 bits.
    """
    bound = (
        max(int(np.abs(queries).max()), 1)
        * max(int(np.abs(vectors).max()), 1)
        * vectors.shape[1]
    )
    dtype = np.int64 if bound <= _INT64_INFO.max else object
    if bound >= 1 << 53:
        queries, vectors = (
            np.frompyfunc(int, 1, 1)(matrix).astype(dtype)
            for matrix in (queries, vectors)
        )
    slices = zip(
        *(np.array_split(matrix, n_slices, axis=1) for matrix in (queries, vectors)),
        strict=True,
    )
    return [(left @ right.T).astype(dtype) for left, right in slices]


def _slice_rows[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows, size: int
) -> Iterator[Rows]:
    return (rows.slice(offset, size) for offset in range(0, rows.num_rows, size))


def _as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``n_dims``.

    Truncation is safe because dimensions beyond the longest query don't contribute to any score.
    """
    vectors, matrix = pc.list_slice(vectors, 0, n_dims), np.zeros(
        (len(vectors), n_dims)
    )
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix

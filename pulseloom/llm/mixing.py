"""Mix sources to target weights with hash thresholds, without sorting any documents.

Each document gets a sampling hash of its id (the ``ticket`` column). A source's target is met by a number of full
passes plus the documents whose hash is below a threshold. The threshold comes from a histogram of document sizes
bucketed by the leading hash bits. Only the bucket where the budget runs out is refined using the next bits.
Samples are nested: a smaller budget selects a subset of what a larger one selects.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.llm.corpus import select_texts
from pulseloom.operators.hot_keys import attach
from pulseloom.operators.series import slice_by_name, with_position
from pulseloom.runtime import broadcast_if_small, materialize

MAX_REPEATS = 3

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources and the null source get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source") == source, float(value))
            for source, value in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default_weight)))
        )

    return add_weights


def cycling_weights(cycle: Sequence[float] = (1, 2, 3)) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        nulls_last = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
        ranked = with_position(
            slice_by_name(sources.withColumn("name", nulls_last), "name"), [], ["name"]
        )
        cycle_index = (F.col("n_before") % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", F.get(F.lit([float(value) for value in cycle]), cycle_index)
        )

    return add_weights


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``share`` times the corpus size is split across sources by weight. Each source is capped at
    ``max_repeats`` times its own size, and the excess is redistributed to the others. The amount sampled from a
    source differs from its target by at most half a document.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` (words, including repeats),
    ``source`` and ``copies``, one row per input row. Null is treated as its own source. A null or empty text has
    size 0, and a source with no words is not sampled. Rows with the same id, or a null id, share a sampling hash
    and are sampled together as one document. Texts are never truncated. Other columns are ignored regardless of
    name, and empty input returns no rows.
    """
    doc_sizes = _compute_hashes_and_sizes(docs, seed)
    quotas = _compute_quotas(doc_sizes, weights, share, max_repeats)
    with_copies = attach(
        doc_sizes, quotas, ["source_key"], spread_by=["ticket"]
    ).withColumn("copies", _copy_count())
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return with_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source_key.source",
        "copies",
    )


def resample_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as ``mix_sources`` specifies."""
    quotas = _compute_quotas(
        _compute_hashes_and_sizes(docs, seed), weights, share, max_repeats
    )
    keyed_docs = docs.select(
        F.struct("*").alias("row"), _source_key(), _sampling_hash(seed)
    )
    with_quotas = attach(keyed_docs, quotas, ["source_key"], spread_by=["ticket"])
    return with_quotas.select(
        "row", F.explode(F.array_repeat(F.lit(0), _copy_count().cast("int")))
    ).select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _sampling_hash(seed: int) -> Column:
    doc_hash = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(doc_hash, 64 - _SAMPLING_HASH_BITS).alias("ticket")


def _copy_count() -> Column:
    return F.col("passes") + (F.col("ticket") < F.col("threshold")).cast("long")


def _compute_hashes_and_sizes(docs: DataFrame, seed: int) -> DataFrame:
    texts = select_texts(docs, "source")
    return materialize(
        texts.select(
            "doc_id", _source_key(), _sampling_hash(seed), word_count().alias("size")
        )
    )


def _compute_quotas(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size, target, number of full ``passes`` and hash ``threshold`` for one extra copy."""
    targets = _compute_target_sizes(doc_sizes, weights, share, max_repeats)
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = materialize(targets.withColumn("passes", passes))
    budgets = targets.select(
        "source_key", F.expr("target - passes * source_size").alias("budget")
    ).filter("budget > 0")
    quotas = targets.join(
        _find_thresholds(doc_sizes.filter("size > 0"), budgets), "source_key", "left"
    )
    return materialize(quotas.fillna({"threshold": 0}))


def _compute_target_sizes(
    doc_sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Allocate targets by water-filling: each source gets the same words per unit weight, up to its cap."""
    source_sizes = (
        doc_sizes.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "source_key.source")
    )
    cap = (F.col("source_size") * max_repeats).alias("cap")
    sources = materialize(
        weights(materialize(source_sizes)).select(
            "source_key", "source_size", "weight", cap
        )
    )
    target = F.least("cap", F.col("weight") * _solve_words_per_weight(sources, share))
    return sources.select("source_key", "source_size", target.alias("target"))


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for words per unit weight by redistributing the excess from capped sources until convergence.

    This is Newton's method on a concave function, so a few aggregations suffice for any number of sources.
    """
    estimate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * estimate
        remaining_words = F.sum("source_size") * share - F.sum(
            F.when(is_capped, F.col("cap")).otherwise(0)
        )
        [next_estimate] = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_estimate is None or next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _find_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Narrow each source's boundary bucket to one hash, and include it if that lands at least as close to the budget."""
    candidates = doc_sizes
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        bucket = F.shiftright("ticket", shift)
        boundaries = materialize(
            _find_boundary_buckets(candidates.withColumn("bucket", bucket), budgets)
        )
        if boundaries.filter("first_ticket < last_ticket").isEmpty():
            break
        budgets = boundaries.select("source_key", "budget")
        boundary_keys = broadcast_if_small(boundaries.select("source_key", "bucket"))
        candidates = doc_sizes.withColumn("bucket", bucket).join(
            boundary_keys, boundary_keys.columns, "left_semi"
        )
    threshold = F.col("first_ticket") + (F.col("budget") * 2 >= F.col("size")).cast(
        "long"
    )
    return boundaries.select("source_key", threshold.alias("threshold"))


def _find_boundary_buckets(bucketed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the bucket where each source's budget runs out, with the ``budget`` remaining at its start."""
    histogram = bucketed.groupBy("source_key", "bucket").agg(
        F.sum("size").alias("size"),
        F.min("ticket").alias("first_ticket"),
        F.max("ticket").alias("last_ticket"),
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source_key").orderBy("bucket")
    ) - F.col("size")
    bucket_budgets = histogram.join(budgets, "source_key").withColumn(
        "budget", F.col("budget") - preceding_size
    )
    return bucket_budgets.filter("budget > 0 AND budget <= size")

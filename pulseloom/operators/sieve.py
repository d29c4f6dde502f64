"""Prefilter joins against key sets too large to broadcast, so that only candidate rows are shuffled.

This works like a Bloom filter with one hash function. Nearby keys share a bucket, whose 64-bit hash sets a bit in a
fixed-size bitmap that can always be broadcast. A row whose bit is unset matches no key; the remaining rows may be
false positives and still need an exact join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.runtime import materialize

_FILTER_WORDS = 1 << 19


def split_by_possible_match(
    df: DataFrame, keys: DataFrame, bucket_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidates that may share a ``bucket_hash`` with a key, and definite non-matches."""
    word = F.pmod(F.shiftright(bucket_hash, 6), _FILTER_WORDS)
    bit = bucket_hash.bitwiseAND(63).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitmap = materialize(keys.groupBy(word.alias("_word")).agg(mask.alias("_mask")))
    joined = df.withColumn("_word", word).join(F.broadcast(bitmap), "_word", "left")
    candidates, unmatched = (
        joined.filter(F.zeroifnull(F.getbit("_mask", bit)) == is_set)
        for is_set in (1, 0)
    )
    return candidates.select(*df.columns), unmatched.select(*df.columns)


def prefiltered_semi_join(
    df: DataFrame, keys: DataFrame, bucket_hash: Column, n_tasks: int
) -> DataFrame:
    """Semi join on all columns of ``keys``, using ``n_tasks`` partitions if nonzero. Reads ``keys`` twice."""
    candidates, _ = split_by_possible_match(df, keys, bucket_hash)
    if not n_tasks:
        return candidates.join(keys, keys.columns, "left_semi")
    # Use an inner join on distinct keys: Catalyst would push a semi join below the repartition and shuffle twice.
    distinct_keys = keys.repartition(n_tasks, *keys.columns).distinct()
    return candidates.repartition(n_tasks, *keys.columns).join(
        distinct_keys, keys.columns
    )

"""Salted joins, aggregations and row numbering for data with skewed keys.

Rows are salted with a hash of other columns. Per-key values are replicated only for the salts
that occur with that key, so rare keys add no overhead and hot keys are spread across all tasks.
The input is scanned twice, so it should be cheap to compute.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.operators.frames import AggregateSpec
from pulseloom.runtime import fits_broadcast, get_parallelism

_SALT = "_lane"
SALTS_PER_TASK = 4

# Fixed so that row numbers don't depend on cluster size.
_NUMBERING_SALTS = 512


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, AggregateSpec],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add per-key sums, minima or maxima to each row, like a window aggregate but salted to handle skew."""
    salted = _add_salt(rows, spread_by)
    key_window = Window.partitionBy(*keys)
    salted_aggregates = (
        salted.groupBy(*keys, _SALT)
        .agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(key_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(salted_aggregates, [*keys, _SALT]).drop(_SALT)


def look_up(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join with a lookup table that has at most one row per key."""
    salted = _add_salt(rows, spread_by)
    salted_lookup = salted.select(*keys, _SALT).distinct().join(per_key, list(keys))
    return salted.join(salted_lookup, [*keys, _SALT], how).drop(_SALT)


def attach(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join ``per_key`` to avoid a shuffle if its measured size allows; otherwise use ``look_up``."""
    if fits_broadcast(per_key):
        return rows.join(F.broadcast(per_key), list(keys), how)
    return look_up(rows, per_key, keys, spread_by, how)


def with_row_numbers(
    rows: DataFrame, keys: Sequence[str], id_cols: Sequence[str], name: str
) -> DataFrame:
    """Add consecutive 0-based row numbers per key, in an arbitrary but deterministic order based on ``id_cols``."""
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*id_cols), _NUMBERING_SALTS))
    offset = F.sum("_size").over(Window.partitionBy(*keys).orderBy(_SALT)) - F.col(
        "_size"
    )
    offsets = (
        salted.groupBy(*keys, _SALT)
        .agg(F.count("*").alias("_size"))
        .select(*keys, _SALT, offset.alias(name))
    )
    index_in_salt = (
        F.row_number().over(Window.partitionBy(*keys, _SALT).orderBy(*id_cols)) - 1
    )
    return (
        salted.join(offsets, [*keys, _SALT])
        .withColumn(name, F.col(name) + index_in_salt)
        .drop(_SALT)
    )


def _add_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    n_salts = SALTS_PER_TASK * get_parallelism(rows.sparkSession)
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), n_salts))

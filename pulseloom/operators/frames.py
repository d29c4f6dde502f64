"""DataFrame helpers shared across operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_column_evaluated_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    Catalyst inlines an ordinary column's expression into every pushed-down filter, which would
    repeat a JSON or regex parse many times. Wrapping it in a generator blocks predicate pushdown.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def recency_rank(key: Sequence[str], order: Sequence[str]) -> Column:
    """Return the 1-based row number within each key, sorted by ``order`` descending with nulls last."""
    return F.row_number().over(
        Window.partitionBy(*key).orderBy(*(F.desc_nulls_last(name) for name in order))
    )


def keep_latest(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the latest row by ``order``. Spark prunes each key's rows before the shuffle."""
    return (
        rows.withColumn("_recency", recency_rank(key, order))
        .filter("_recency = 1")
        .drop("_recency")
    )


def aggregate_fields(
    points: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str],
    build_aggregates: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate several fields in one pass and return one row per key and field.

    Fields are unpivoted after aggregation to avoid exploding the input rows.
    """
    aggregates_by_field = {field: build_aggregates(field) for field in fields}
    structs = [
        F.struct(
            F.lit(field).alias("field"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        for field, aggregates in aggregates_by_field.items()
    ]
    return (
        points.groupBy(*keys)
        .agg(F.array(*structs).alias("_fields"))
        .select(*keys, F.inline("_fields"))
    )

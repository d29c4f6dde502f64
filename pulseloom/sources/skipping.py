"""Build a data-skipping predicate of bounded size that covers a batch's keys.

A join can't be pushed down to Parquet, but comparisons with literals can: they prune files and row groups by
their statistics, dictionaries and Bloom filters, and pages by the column index. The predicate is made of bounding
boxes, each a range of entities (users, hosts or file names) and a time range. A row must lie in a box of each kind:

- one per entity, as long as there are few, so that two distant users don't pull in all those between them;
- one per time bucket, so that a batch from all users doesn't pull in the hours before it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from pulseloom.runtime import estimate_total_bytes

MAX_BOXES = 16

# Number of hash buckets for entities. Entities that collide share one box that spans them all.
_OWNER_BUCKETS = 1024
_PAGE_ROWS = 1000


@dataclass(frozen=True)
class PruningSummary:
    """A batch's partitions, a predicate that all its rows satisfy, the size of selected columns, and its row count."""

    partitions: list[dict[str, str | None]]
    condition: Column
    n_bytes: int
    n_rows: int


@dataclass(frozen=True)
class RangeColumn:
    """A long or timestamp column to bound. Rows with the same ``span`` share a box; ``reach`` extends its upper bound."""

    column: str
    span: Column
    reach: int = 0


class _BoundingBox(NamedTuple):
    first: int
    last: int
    least: str
    greatest: str


def writer_options(key: Sequence[str]) -> dict[str, object]:
    """Return Parquet options for lookups in key-sorted files: small pages and a Bloom filter on the last key column."""
    if not key:
        return {}
    return {
        "parquet.page.row.count.limit": _PAGE_ROWS,
        f"parquet.bloom.filter.enabled#{key[-1]}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def compute_pruning_summary(
    df: DataFrame,
    entity_col: str,
    partition_by: Mapping[str, Column] | None = None,
    axis: RangeColumn | None = None,
    sized: Sequence[str] = (),
) -> PruningSummary:
    """Summarise the rows in one pass. Rows with a null entity or range value can't match, and are excluded."""
    is_timestamp = (
        axis is not None and df.schema[axis.column].dataType == TimestampType()
    )
    range_value = (
        F.lit(0)
        if axis is None
        else F.unix_micros(axis.column) if is_timestamp else F.col(axis.column)
    )
    partition_cols = partition_by or {"all": F.lit(True)}
    span = F.lit(0) if axis is None else F.zeroifnull(axis.span)
    grouping_cols = {
        "_partition": F.struct(
            *(F.col(name).cast("string").alias(name) for name in partition_cols)
        ),
        "_lane": F.pmod(F.xxhash64(entity_col), _OWNER_BUCKETS),
        "_span": F.col("_span"),
    }
    stats = (
        df.filter(F.col(entity_col).isNotNull() & range_value.isNotNull())
        .withColumns({**partition_cols, "_span": span})
        .groupBy(entity_col, *partition_cols, "_span")
        .agg(
            F.min(range_value).alias("_first"),
            F.max(range_value).alias("_last"),
            estimate_total_bytes(sized).alias("_bytes"),
            F.count("*").alias("_rows"),
        )
        .withColumns(grouping_cols)
        .groupingSets([[name] for name in grouping_cols], *grouping_cols)
        .agg(
            F.struct(
                F.min("_first"), F.max("_last"), F.min(entity_col), F.max(entity_col)
            ).alias("box"),
            F.sum("_bytes").alias("n_bytes"),
            F.sum("_rows").alias("n_rows"),
        )
        .collect()
    )
    by_partition, by_entity_bucket, by_span = (
        [row for row in stats if row[name] is not None] for name in grouping_cols
    )

    def to_predicate(box: _BoundingBox) -> Column:
        entity_predicate = _build_range_predicate(
            F.col(entity_col), box.least, box.greatest
        )
        if axis is None:
            return entity_predicate
        return entity_predicate & _build_range_predicate(
            F.col(axis.column), box.first, box.last + axis.reach, is_timestamp
        )

    condition = reduce(
        or_,
        map(to_predicate, _merge_boxes([_BoundingBox(*row.box) for row in by_span])),
        F.lit(False),
    )
    if len(by_entity_bucket) <= MAX_BOXES:
        condition &= reduce(
            or_,
            (to_predicate(_BoundingBox(*row.box)) for row in by_entity_bucket),
            F.lit(False),
        )
    partitions = [row["_partition"].asDict() for row in by_partition]
    n_bytes, n_rows = (
        sum(row[name] for row in by_partition) for name in ("n_bytes", "n_rows")
    )
    return PruningSummary(partitions, condition, n_bytes, n_rows)


def _build_range_predicate(
    column: Column, low: object, high: object, is_timestamp: bool = False
) -> Column:
    """Build a range predicate, or an equality if the bounds are equal, since only equality can use a Bloom filter."""
    bounds = [
        F.timestamp_micros(F.lit(bound)) if is_timestamp else F.lit(bound)
        for bound in (low, high)
    ]
    return column == bounds[0] if low == high else column.between(*bounds)


def _merge_boxes(boxes: list[_BoundingBox]) -> list[_BoundingBox]:
    """Merge boxes that are adjacent in time until at most ``MAX_BOXES`` remain, preserving the widest gaps."""
    boxes = sorted(boxes)
    gaps_widest_first = sorted(
        range(1, len(boxes)),
        key=lambda index: boxes[index - 1].last - boxes[index].first,
    )
    boundaries = sorted({0, *gaps_widest_first[: MAX_BOXES - 1], len(boxes)})
    groups = (
        zip(*boxes[start:stop], strict=True) for start, stop in pairwise(boundaries)
    )
    return [
        _BoundingBox(min(first), max(last), min(least), max(greatest))
        for first, last, least, greatest in groups
    ]

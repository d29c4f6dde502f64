"""Filter stored rows by their position in a file, when there are too many keys to broadcast.

Joining on those keys would shuffle the full stored rows. A bitmap of positions takes about one bit per stored
row, so the bitmaps for a group of files can be broadcast, and the rows are filtered without a shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.runtime import MAX_BROADCAST_BYTES

_BLOCK = "_row DIV 4096"
_WORD = "CAST(_row DIV 64 % 64 AS TINYINT)"
_BIT = "CAST(_row % 64 AS INT)"

# Stored bytes whose rows one task can sort without spilling, even for densely stored points of a few bytes each.
_TASK_BYTES = 8 << 20


def build_row_bitmaps(positions: DataFrame, file_col: str) -> DataFrame:
    """Pack (file, ``_row``) positions into ``_masks`` per file and ``_block``, with an estimated size in ``_bytes``."""
    by_word = positions.groupBy(
        file_col, F.expr(_BLOCK).alias("_block"), F.expr(_WORD).alias("word")
    )
    by_block = by_word.agg(
        F.expr(f"bit_or(shiftleft(1L, {_BIT}))").alias("mask")
    ).groupBy(file_col, "_block")
    masks = F.map_from_entries(F.collect_list(F.struct("word", "mask")))
    return by_block.agg(masks.alias("_masks"), (384 + 9 * F.count("*")).alias("_bytes"))


def filter_by_row_bitmaps(df: DataFrame, marks: DataFrame, marked: bool) -> DataFrame:
    """Keep the rows whose ``_file`` and ``_row`` are set in the bitmaps, or all other rows if ``marked`` is false."""
    joined = df.withColumn("_block", F.expr(_BLOCK)).join(
        F.broadcast(marks), ["_file", "_block"], "left"
    )
    bit = F.getbit(F.try_element_at("_masks", F.expr(_WORD)), F.expr(_BIT))
    return joined.filter(F.zeroifnull(bit) == int(marked)).select(*df.columns)


def group_files_by_size(
    files: Iterable[tuple[str, int, int]], n_tasks: int
) -> list[list[str]]:
    """Group files, given as (file, size, bitmap size), so each group fits ``n_tasks`` tasks and the broadcast limit."""
    groups, group_bytes, group_bitmap_bytes = [], 0, 0
    for file, n_bytes, bitmap_bytes in sorted(files):
        group_bytes = group_bytes + n_bytes
        group_bitmap_bytes = group_bitmap_bytes + bitmap_bytes
        if (
            not groups
            or group_bytes > n_tasks * _TASK_BYTES
            or group_bitmap_bytes > MAX_BROADCAST_BYTES
        ):
            groups.append([])
            group_bytes = n_bytes
            group_bitmap_bytes = bitmap_bytes
        groups[-1].append(file)
    return groups

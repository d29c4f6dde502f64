"""Find the beats where a segment must restart because the reconstructed timestamp would overflow 64 bits.

A restart shifts all later timestamps in its segment by a constant, which determines where the next restart occurs.
Segments are split into bounded chunks, and each chunk is scanned for overflows using an estimate of its initial
shift. The results refine the estimates until they reach a fixed point. Each iteration finalizes at least one
more chunk per segment; a single extreme interval takes about three iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import floor_div
from pulseloom.operators.hot_keys import attach
from pulseloom.operators.series import SLICE, preceding_frame, slice_window
from pulseloom.runtime import materialize

STRETCH_BEATS = 1024

_STORABLE_NS = (-(2**63), 2**63 - 1)
_EXACT = "decimal(38,0)"


def find_overflow_restarts(beats: DataFrame, segment_key: Sequence[str]) -> DataFrame:
    """Return the ``file_name`` and ``pos`` of each beat whose timestamp overflows.

    ``beats`` should be cheap to read. It must have a ``SLICE`` that is non-decreasing in file order, ``raw_ts_ns``,
    and a decimal ``ts_ns`` computed without any restarts.
    """
    chunks = materialize(_chunk_overflowing_segments(beats, segment_key))
    chunk_key = [*segment_key, SLICE, "stretch"]
    preceding_window = preceding_frame(
        Window.partitionBy(*segment_key).orderBy(SLICE, "stretch")
    )
    final_shift = F.when(F.size("found.restarts") > 0, F.col("found.shift"))
    initial_shift = F.zeroifnull(
        F.last(final_shift, ignorenulls=True).over(preceding_window)
    )

    estimates = chunks.select(*chunk_key, F.lit(0).cast(_EXACT).alias("shift"))
    while True:
        scanned = materialize(
            chunks.join(estimates, chunk_key).select(
                *chunk_key, "shift", _scan_chunk_for_overflows().alias("found")
            )
        )
        estimates = materialize(
            scanned.select(
                *chunk_key, F.col("shift").alias("tried"), initial_shift.alias("shift")
            )
        )
        if estimates.filter("shift != tried").isEmpty():
            return scanned.select(F.inline("found.restarts"))


def _chunk_overflowing_segments(
    beats: DataFrame, segment_key: Sequence[str]
) -> DataFrame:
    """Collect the beats of overflowing segments into sorted arrays of bounded length."""
    overflowing_segments = materialize(
        beats.filter(~F.col("ts_ns").between(*_STORABLE_NS))
        .select(*segment_key)
        .distinct()
    )
    row_index = F.row_number().over(slice_window(segment_key, "file_name", "pos")) - 1
    return (
        attach(beats, overflowing_segments, segment_key, spread_by=["file_name"])
        .withColumn("row", row_index)
        .groupBy(*segment_key, SLICE, floor_div("row", STRETCH_BEATS).alias("stretch"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("row", "file_name", "pos", "raw_ts_ns", "ts_ns")
                )
            ).alias("beats")
        )
    )


def _scan_chunk_for_overflows() -> Column:
    """Compute a chunk's ``restarts`` and final ``shift`` from its initial ``shift``."""

    def make_state(shift: Column, restarts: Column) -> Column:
        return F.struct(shift.cast(_EXACT).alias("shift"), restarts.alias("restarts"))

    def update_state(acc: Column, beat: Column) -> Column:
        position = F.struct(
            beat["file_name"].alias("file_name"), beat["pos"].alias("pos")
        )
        restart_state = make_state(
            beat["raw_ts_ns"] - beat["ts_ns"], F.array_append(acc["restarts"], position)
        )
        return F.when(
            (beat["ts_ns"] + acc["shift"]).between(*_STORABLE_NS), acc
        ).otherwise(restart_state)

    empty_restarts = F.array().cast("array<struct<file_name: string, pos: int>>")
    return F.aggregate(
        "beats", make_state(F.col("shift"), empty_restarts), update_state
    )

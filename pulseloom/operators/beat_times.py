"""Reconstruct heartbeat timestamps from RR intervals.

The phone timestamps each beat on arrival, so timestamps jitter while the intervals are exact.
Within a continuous segment, a beat's timestamp is the segment's first raw timestamp plus the cumulative
sum of subsequent intervals. Beats are ordered by file name and position, never by their unreliable timestamps.

Each user's files are range-partitioned by name into slices. Each slice is aggregated to one row, these
summaries determine every slice's initial state, and all slices are then repaired in parallel.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, nanos
from pulseloom.operators.hot_keys import attach
from pulseloom.operators.overflows import find_overflow_restarts
from pulseloom.operators.series import (
    SLICE,
    slice_summary_window,
    preceding_frame,
    slice_window,
    slice_by_name,
    cumulative_frame,
    sum_before,
    with_position,
)
from pulseloom.operators.uploads import unpack
from pulseloom.runtime import materialize, get_parallelism
from pulseloom.signals import RRI, SENSOR

# A gap of at least this length between beats starts a new segment.
MAX_BEAT_GAP = timedelta(seconds=3)

# Exceeds the int64 timestamp range. Any interval this long overflows, so longer ones can be clamped to it.
_OVERFLOW_INTERVAL_US = 2e16


@dataclass(frozen=True)
class RepairRule:
    """Defines the key columns of a beat series and its segment boundaries.

    Lenient mode takes the gap between raw timestamps modulo one day and never starts a segment at
    a series' last beat. Strict mode starts one at every out-of-order timestamp and every long gap.
    """

    series: tuple[str, ...] = ("user_id",)
    strict: bool = False
    max_gap: timedelta = MAX_BEAT_GAP

    def breaks(self, previous_ns: Column, raw_ns: Column) -> Column:
        """Return whether the gap between two raw timestamps starts a new segment."""
        if self.strict:
            gap_end = F.try_add(previous_ns, F.lit(nanos(self.max_gap)))
            return (raw_ns < previous_ns) | gap_end.isNotNull() & (raw_ns >= gap_end)
        day_ns = F.lit(nanos(DAY))
        return F.pmod(
            F.pmod(raw_ns, day_ns) - F.pmod(previous_ns, day_ns), day_ns
        ) >= nanos(self.max_gap)


PER_USER = RepairRule()
STRICT_PER_SENSOR = RepairRule(series=SENSOR, strict=True)


def number_beats(files: DataFrame) -> DataFrame:
    """Explode valid heartbeat files into beats and add ``beat_no``, a 1-based sequence number per user."""
    files_with_offsets = with_position(
        _slice_files(files), ["user_id"], ["file_name"], weight=F.size("lines")
    )
    return unpack(files_with_offsets, RRI).withColumn(
        "beat_no", F.col("n_before") + F.col("pos") + 1
    )


def repair_beat_times(files: DataFrame, rule: RepairRule = PER_USER) -> DataFrame:
    """Explode valid heartbeat files into beats and add the corrected timestamp ``ts_ns``.

    Also adds ``segment_no``, 1-based within the series, and ``first_device``, the sensor of the
    series' first file. A beat whose corrected timestamp would overflow int64 starts a new segment.
    """
    files = _slice_files(files, rule.series)
    at_risk_series = _find_series_near_overflow(files, rule)
    if at_risk_series.isEmpty():
        return _repair(files, rule, "bigint", F.lit(False))
    flagged_files = attach(
        files,
        materialize(at_risk_series),
        rule.series,
        spread_by=["file_name"],
        how="left",
    )
    safe_files, at_risk_files = (
        flagged_files.filter(F.col("years").isNull() == is_safe).drop("years")
        for is_safe in (True, False)
    )
    return _repair(safe_files, rule, "bigint", F.lit(False)).unionByName(
        _repair_with_restarts(materialize(at_risk_files), rule)
    )


def summarize_segments(repaired_beats: DataFrame) -> DataFrame:
    """Aggregate beats by user and segment, including the maximum drift between corrected and raw timestamps."""
    drift = F.abs(F.try_subtract("ts_ns", "raw_ts_ns"))
    file_summaries = repaired_beats.groupBy("user_id", "segment_no", "file_name").agg(
        F.count("*").alias("n_beats"),
        F.min_by("ts_ns", "pos").alias("start_ns"),
        F.max_by("ts_ns", "pos").alias("end_ns"),
        F.max(drift).alias("max_drift_ns"),
    )
    return file_summaries.groupBy("user_id", "segment_no").agg(
        F.min("file_name").alias("first_file"),
        F.sum("n_beats").alias("n_beats"),
        F.min_by("start_ns", "file_name").alias("start_ns"),
        F.max_by("end_ns", "file_name").alias("end_ns"),
        F.max("max_drift_ns").alias("max_drift_ns"),
    )


def _slice_files(files: DataFrame, series_keys: Sequence[str] = ()) -> DataFrame:
    columns = dict.fromkeys([*series_keys, *SENSOR, "file_name", "lines"])
    return slice_by_name(materialize(files.select(*columns)), "file_name")


def _beat_window(rule: RepairRule) -> WindowSpec:
    return slice_window(rule.series, "file_name", "pos")


def _repair(
    files: DataFrame, rule: RepairRule, sum_type: str, is_restart: Column
) -> DataFrame:
    """Repair timestamps, summing intervals as ``sum_type``. Segments start per ``rule`` or where ``is_restart`` is true."""

    def explode_beats(packed_files: DataFrame) -> DataFrame:
        interval_us = F.greatest(
            F.least(F.col("rr_ms") * 1000, F.lit(_OVERFLOW_INTERVAL_US)),
            F.lit(-_OVERFLOW_INTERVAL_US),
        )
        columns = {
            "interval_us": F.round(interval_us).cast("long").cast(sum_type),
            "_restarted": is_restart,
        }
        return unpack(packed_files, RRI).withColumns(columns).drop("_restarts")

    keys = [SLICE, *rule.series]
    # Shuffle before exploding. The packed size understates the work, so set the partition count explicitly.
    partitioned_files = files.repartition(get_parallelism(files.sparkSession), *keys)
    start_states = _compute_slice_start_states(
        explode_beats(partitioned_files), rule
    ).join(_first_devices(files, rule), keys, "left")
    return _repair_slices(
        explode_beats(partitioned_files.join(start_states.hint("merge"), keys)), rule
    )


def _find_series_near_overflow(files: DataFrame, rule: RepairRule) -> DataFrame:
    """Return the series that could overflow the int64 nanosecond range of 292 years either side of 1970.

    ``years`` is the series' maximum distance from 1970 plus the sum of its absolute intervals.
    """

    def add_interval(acc: Column, line: Column) -> Column:
        return acc + F.abs(F.substring_index(line, " ", -1).cast("double"))

    years_from_epoch = (
        F.abs(F.substring(extreme_fn("lines"), 1, 4).cast("int") - 1970)
        for extreme_fn in (F.array_min, F.array_max)
    )
    max_years = F.max(F.greatest(*years_from_epoch)) + F.sum(
        F.aggregate("lines", F.lit(0.0), add_interval)
    ) / (365 * 86_400_000)
    return (
        files.groupBy(*rule.series).agg(max_years.alias("years")).filter("years > 290")
    )


def _repair_with_restarts(files: DataFrame, rule: RepairRule) -> DataFrame:
    """Repair in two passes using decimals: locate int64 overflows, then rerun with new segments starting there."""
    decimal_type = "decimal(28,0)"
    unbounded_beats = _repair(
        files.withColumn("slice", F.col(SLICE)), rule, decimal_type, F.lit(False)
    )
    restart_beats = find_overflow_restarts(
        materialize(unbounded_beats.withColumnRenamed("slice", SLICE)),
        [*rule.series, "segment_no"],
    )
    restarts_by_file = materialize(
        restart_beats.groupBy("file_name").agg(F.collect_list("pos").alias("_restarts"))
    )
    is_restart = F.coalesce(F.array_contains("_restarts", F.col("pos")), F.lit(False))
    repaired_beats = _repair(
        files.join(restarts_by_file, "file_name", "left"),
        rule,
        decimal_type,
        is_restart,
    )
    return repaired_beats.withColumn("ts_ns", F.col("ts_ns").cast("long"))


def _anchor(is_segment_start: Column, raw_ns: Column, elapsed_us: Column) -> Column:
    """Return a struct of the raw timestamp and cumulative interval sum at a segment start, or null elsewhere."""
    return F.when(
        is_segment_start,
        F.struct(raw_ns.alias("raw_ts_ns"), elapsed_us.alias("elapsed")),
    )


def _summarize_slices(beats: DataFrame, rule: RepairRule) -> DataFrame:
    """Aggregate each slice to its first and last beats, interval total and locally detectable segment breaks."""
    window = _beat_window(rule)
    raw_ns = F.col("raw_ts_ns")
    break_row = F.when(F.col("breaks"), F.col("row"))
    return (
        beats.withColumns(
            {
                "row": F.row_number().over(window),
                "breaks": rule.breaks(F.lag(raw_ns).over(window), raw_ns)
                | F.col("_restarted"),
                "elapsed": F.sum("interval_us").over(cumulative_frame(window)),
            }
        )
        .groupBy(SLICE, *rule.series)
        .agg(
            F.min_by(raw_ns, "row").alias("first_raw"),
            F.min_by("elapsed", "row").alias("first_elapsed"),
            F.max_by(raw_ns, "row").alias("last_raw"),
            F.max_by("elapsed", "row").alias("total_elapsed"),
            F.count(break_row).alias("n_breaks"),
            F.min(break_row).eqNullSafe(1).alias("first_breaks"),
            F.max_by(raw_ns, break_row).alias("break_raw"),
            F.max_by("elapsed", break_row).alias("break_elapsed"),
        )
    )


def _compute_slice_start_states(beats: DataFrame, rule: RepairRule) -> DataFrame:
    """Return one row per slice with the state of its series just before the slice's first beat."""
    window = slice_summary_window(rule.series)
    previous_ns = F.col("_raw_before")
    elapsed_before = F.col("_elapsed_before")
    breaks_at_boundary = ~F.col("first_breaks") & (
        previous_ns.isNull() | rule.breaks(previous_ns, F.col("first_raw"))
    )
    last_anchor = F.coalesce(
        _anchor(
            F.col("n_breaks") > 0,
            F.col("break_raw"),
            elapsed_before + F.col("break_elapsed"),
        ),
        _anchor(
            breaks_at_boundary,
            F.col("first_raw"),
            elapsed_before + F.col("first_elapsed"),
        ),
    )
    return (
        _summarize_slices(beats, rule)
        .withColumns(
            {
                "_raw_before": F.lag("last_raw").over(window),
                "_elapsed_before": sum_before("total_elapsed", window),
            }
        )
        .select(
            SLICE,
            *rule.series,
            previous_ns,
            elapsed_before,
            F.last(last_anchor, ignorenulls=True)
            .over(preceding_frame(window))
            .alias("_anchor_before"),
            sum_before(
                F.col("n_breaks") + breaks_at_boundary.cast("long"), window
            ).alias("_segments_before"),
            F.lead(SLICE).over(window).isNull().alias("_is_last_slice"),
        )
    )


def _repair_slices(beats: DataFrame, rule: RepairRule) -> DataFrame:
    """Repair each slice from its initial state. ``_elapsed`` is the cumulative interval sum across the series."""
    window = _beat_window(rule)
    raw_ns = F.col("raw_ts_ns")
    previous_ns = F.coalesce(F.lag(raw_ns).over(window), "_raw_before")
    is_break = rule.breaks(previous_ns, raw_ns)
    if not rule.strict:
        is_break &= ~(F.col("_is_last_slice") & F.lead(raw_ns).over(window).isNull())
    anchor = F.last(
        _anchor(F.col("_starts"), raw_ns, F.col("_elapsed")), ignorenulls=True
    ).over(cumulative_frame(window))
    repaired_beats = (
        beats.withColumns(
            {
                "_starts": previous_ns.isNull() | is_break | F.col("_restarted"),
                "_elapsed": F.col("_elapsed_before")
                + F.sum("interval_us").over(cumulative_frame(window)),
            }
        )
        .withColumns(
            {
                "_anchor": F.coalesce(anchor, "_anchor_before"),
                "segment_no": F.col("_segments_before")
                + F.count_if("_starts").over(cumulative_frame(window)),
            }
        )
        .withColumn(
            "ts_ns",
            F.col("_anchor.raw_ts_ns")
            + 1000 * (F.col("_elapsed") - F.col("_anchor.elapsed")),
        )
    )
    return repaired_beats.select(
        *(name for name in repaired_beats.columns if not name.startswith("_"))
    )


def _first_devices(files: DataFrame, rule: RepairRule) -> DataFrame:
    """Return one row per slice with the sensor of its series' first file, even if that file has no beats."""
    return (
        files.groupBy(SLICE, *rule.series)
        .agg(F.min_by("device_address", "file_name").alias("first_device"))
        .withColumn(
            "first_device",
            F.first("first_device").over(
                cumulative_frame(slice_summary_window(rule.series))
            ),
        )
    )

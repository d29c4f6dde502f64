"""Repeated times in motion files.

A sensor stamps a whole packet of samples with one time. The store keeps one point per time, so
the repeats are moved apart before they are stored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseloom.functions.times import floor_div
from pulseloom.operators.series import cumulative_frame

# The step by which a repeated time is moved, in nanoseconds.
SHIFT_NS = 123_456


def find_duplicate_times(samples: DataFrame) -> DataFrame:
    """The raw times that occur on several lines of one file."""
    return (
        samples.groupBy("file_name", "raw_ts_ns")
        .agg(F.count("*").alias("n_samples"), F.min("pos").alias("first_pos"))
        .filter(F.col("n_samples") > 1)
    )


def resolve_time_collisions(samples: DataFrame, shift_ns: int = SHIFT_NS) -> DataFrame:
    """Add ``ts_ns``: the raw time plus the fewest shifts that make it unique within its file.

    Only times that are equal modulo the shift can collide. Among those, in time order, a sample
    lands on its own time or one shift after the sample before it, whichever is later. That
    recurrence is a running maximum, so one window does what would otherwise take a loop.
    A sample that would be shifted beyond the last storable instant stays where it is.
    """
    # A sort compares the first eight bytes of its first column cheaply, and those of file names are mostly equal.
    prefix = F.shiftleft(F.xxhash64("file_name"), shift_ns.bit_length()).bitwiseXOR(
        F.col("_phase")
    )
    rivals = Window.partitionBy("_prefix", "file_name", "_phase").orderBy(
        "raw_ts_ns", "pos"
    )
    n_shifts = F.max("_slack").over(cumulative_frame(rivals)) - F.col("_slack")
    return (
        samples.withColumn("_phase", F.pmod("raw_ts_ns", F.lit(shift_ns)))
        .withColumn("_prefix", prefix)
        .withColumn(
            "_slack", floor_div("raw_ts_ns", shift_ns) - F.row_number().over(rivals)
        )
        .withColumn(
            "ts_ns",
            F.coalesce(F.try_add("raw_ts_ns", n_shifts * shift_ns), "raw_ts_ns"),
        )
        .drop("_phase", "_prefix", "_slack")
    )

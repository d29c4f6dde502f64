"""Series catalogue: the value count and first and last timestamps per user, sensor and field."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import HOUR, bucket_start, timestamp_from_ns
from pulseloom.operators.energy import FIVE_SECONDS, resume_points
from pulseloom.operators.frames import aggregate_fields
from pulseloom.signals import SENSOR

SERIES_KEY = (*SENSOR, "field")
SENSOR_HOUR = (*SENSOR, "hour_start")


def hour_of(ts_col: str) -> Column:
    return bucket_start(ts_col, HOUR).alias("hour_start")


def energy_as_points(energy: DataFrame) -> DataFrame:
    """Convert 5-second energy buckets to points with an empty device address.

    ``ts_ns`` is the bucket end. ``ts`` is the minute start, which determines the hour a point is assigned to.
    """
    return energy.select(
        "user_id",
        F.lit("").alias("device_address"),
        F.col("minute_start").alias("ts"),
        F.try_multiply(F.unix_micros("bucket_end"), F.lit(1000)).alias("ts_ns"),
        F.col("energy").alias(FIVE_SECONDS.field),
    )


def summarize_hours(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``first_ts_ns`` and ``last_ts_ns`` for each series and hour with non-null values."""

    def build_aggregates(field: str) -> dict[str, Column]:
        ts_ns = F.when(F.col(field).isNotNull(), F.col("ts_ns"))
        return {
            "n_values": F.count(field),
            "first_ts_ns": F.min(ts_ns),
            "last_ts_ns": F.max(ts_ns),
        }

    return aggregate_fields(
        points.withColumn("hour_start", hour_of("ts")),
        fields,
        SENSOR_HOUR,
        build_aggregates,
    ).filter("n_values > 0")


def summarize_series(hourly_stats: DataFrame) -> DataFrame:
    """Roll up hourly statistics to one row per series."""
    return hourly_stats.groupBy(*SERIES_KEY).agg(
        F.sum("n_values").alias("n_values"),
        F.min("first_ts_ns").alias("first_ts_ns"),
        F.max("last_ts_ns").alias("last_ts_ns"),
    )


def users_from_catalogue(catalogue: DataFrame) -> DataFrame:
    """Return the distinct users with at least one value."""
    return catalogue.select("user_id").distinct()


def resume_points_from_catalogue(catalogue: DataFrame, now: datetime) -> DataFrame:
    """Compute ``resume_points`` from the catalogue, using only each series' first sample and last bucket."""
    sample_series = catalogue.filter(F.col("field") == "x_acm")
    energy_series = catalogue.filter(F.col("field") == FIVE_SECONDS.field)
    return resume_points(
        sample_series.select(
            "user_id",
            timestamp_from_ns("first_ts_ns").alias("ts"),
            F.lit(0.0).alias("x_acm"),
        ),
        energy_series.select(
            "user_id", timestamp_from_ns("last_ts_ns").alias("bucket_end")
        ),
        now,
    )

"""Aggregates over the signal tables. Each reads a table once and combines before it shuffles."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import (
    MINUTE,
    SECOND,
    bucket_end,
    bucket_start,
    floor_div,
    micros,
    micros_between,
    utc_day,
)
from pulseloom.operators.frames import aggregate_fields, union_all
from pulseloom.signals import SENSOR, Points

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
QUANTILE_ACCURACY = 5000
ACTIVE_USER_DAYS = 30

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def union_signal_points(points: Points, columns: Sequence[str]) -> DataFrame:
    """The given columns of every signal table, with the ``signal`` that each row came from."""
    return union_all(
        table.select(F.lit(signal.name).alias("signal"), *columns)
        for signal, table in points.items()
    )


def known_users(points: Points) -> DataFrame:
    """The users that have a point of any signal."""
    return union_signal_points(points, ["user_id"]).select("user_id").distinct()


def count_by_day(points: Points) -> DataFrame:
    """Non-null values per user, UTC day and field. There are no zero rows."""
    return union_all(
        count_fields_by_day(table, signal.fields) for signal, table in points.items()
    )


def count_fields_by_day(table: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``count_by_day`` for the given fields of one table."""
    dated = table.withColumn("day", utc_day("ts"))
    counts = aggregate_fields(
        dated, fields, ["user_id", "day"], lambda field: {"n": F.count(field)}
    )
    return counts.filter(F.col("n") > 0)


def points_by_day(points: Points) -> DataFrame:
    """Points per signal, user and UTC day, null values or not."""
    stacked = union_signal_points(points, ["user_id", "ts"])
    return stacked.groupBy("signal", "user_id", utc_day("ts").alias("day")).agg(
        F.count("*").alias("n")
    )


def resample(points: Points, width: timedelta = MINUTE) -> DataFrame:
    """Count, sum and extremes per user, field and bucket, labelled by the bucket's end."""

    def measures(field: str) -> dict[str, Column]:
        return {
            "n": F.count(field),
            "total": F.round(F.sum(field), 6),
            "lowest": F.min(field),
            "highest": F.max(field),
        }

    buckets = union_all(
        aggregate_fields(
            table.withColumn("bucket_end", bucket_end("ts", width)),
            signal.fields,
            ["user_id", "bucket_end"],
            measures,
        )
        for signal, table in points.items()
    )
    return buckets.filter(F.col("n") > 0).select(
        "user_id", "field", "bucket_end", "n", "total", "lowest", "highest"
    )


def first_and_last(points: Points) -> DataFrame:
    """The earliest and latest non-null value per user and field. The sensor breaks a tie."""

    def ends(field: str) -> dict[str, Column]:
        time = F.when(F.col(field).isNotNull(), F.col("ts_ns"))
        return {
            "first_ts_ns": F.min(time),
            "first_reading": F.min_by(field, time),
            "last_ts_ns": F.max(time),
            "last_reading": F.max_by(field, time),
        }

    # Per sensor all aggregates are numbers, so the points are hashed and never sorted.
    per_sensor = union_all(
        aggregate_fields(table, signal.fields, SENSOR, ends)
        for signal, table in points.items()
    )
    return (
        per_sensor.filter(F.col("first_ts_ns").isNotNull())
        .groupBy("user_id", "field")
        .agg(
            F.min("first_ts_ns").alias("first_ts_ns"),
            F.min_by("first_reading", F.struct("first_ts_ns", "device_address")).alias(
                "first_reading"
            ),
            F.max("last_ts_ns").alias("last_ts_ns"),
            F.max_by("last_reading", F.struct("last_ts_ns", "device_address")).alias(
                "last_reading"
            ),
        )
    )


def count_late_and_early_points(points: Points) -> DataFrame:
    """Per signal, user and day: how many points were stored on a later day, or before their time."""
    return (
        union_signal_points(points, ["user_id", "ts", "written_at"])
        .groupBy("signal", "user_id", utc_day("ts").alias("day"))
        .agg(
            F.count("*").alias("n_points"),
            F.count_if(utc_day("written_at") > utc_day("ts")).alias("n_late"),
            F.count_if(F.col("ts") > F.col("written_at")).alias("n_future"),
            floor_div(F.max(micros_between("ts", "written_at")), micros(SECOND)).alias(
                "max_delay_s"
            ),
        )
    )


def coverage(points: Points) -> DataFrame:
    """Per user and day, the seconds in which each signal has a complete point, and all do.

    A minute's covered seconds are the bits of one number, so a row per minute is shuffled.
    """
    second = F.pmod(floor_div(F.unix_micros("ts"), micros(SECOND)), 60).cast("int")
    second_bit = F.call_function("shiftleft", F.lit(1).cast("long"), second)
    names = [signal.name for signal in points]
    in_all = F.col(names[0])
    for name in names[1:]:
        in_all = in_all.bitwiseAND(F.col(name))
    return (
        union_all(
            table.filter(signal.is_complete()).select(
                "user_id",
                bucket_start("ts", MINUTE).alias("minute_start"),
                second_bit.alias(signal.name),
            )
            for signal, table in points.items()
        )
        .groupBy("user_id", "minute_start")
        .agg(*(F.coalesce(F.bit_or(name), F.lit(0)).alias(name) for name in names))
        .withColumn("all", in_all)
        .groupBy("user_id", utc_day("minute_start").alias("day"))
        .agg(
            *(
                F.sum(F.bit_count(name)).alias(f"{name}_seconds")
                for name in [*names, "all"]
            )
        )
    )


def estimate_quantiles(points: Points, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Low, middle and high values per user and field, within 1/accuracy of their true rank."""

    def measures(field: str) -> dict[str, Column]:
        return {
            "n": F.count(field),
            "quantiles": F.percentile_approx(field, list(QUANTILES.values()), accuracy),
        }

    named = (
        F.col("quantiles")[position].alias(name)
        for position, name in enumerate(QUANTILES)
    )
    return (
        union_all(
            aggregate_fields(table, signal.fields, ["user_id"], measures)
            for signal, table in points.items()
        )
        .filter(F.col("n") > 0)
        .select("user_id", "field", "n", *named)
    )


def estimate_active_users(points: Points, n_days: int = ACTIVE_USER_DAYS) -> DataFrame:
    """Distinct users on each day with data and in the days up to it, from merged daily sketches."""
    days = (
        union_signal_points(points, ["user_id", "ts"])
        .groupBy(utc_day("ts").alias("seen_on"), "user_id")
        .count()
        .groupBy("seen_on")
        # Ids are hashed because a sketch ignores the empty string.
        .agg(
            F.sum("count").alias("n"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("users"),
        )
    )
    same_day = F.col("age") == 0
    return (
        days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .groupBy(F.date_add("seen_on", "age").alias("day"))
        .agg(
            F.max(F.when(same_day, F.col("n"))).alias("n_points"),
            F.max(F.when(same_day, F.hll_sketch_estimate("users"))).alias("users_day"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias(f"users_{n_days}d"),
        )
        .filter(F.col("n_points").isNotNull())
    )

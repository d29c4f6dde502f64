"""Report readings outside their signal's plausible range. Range filters are pushed down to the Parquet scan."""

import calendar
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, as_utc, bucket_start, utc_day
from pulseloom.operators.frames import aggregate_fields, union_all
from pulseloom.operators.points import between, filter_by_user
from pulseloom.operators.rollups import union_signal_points
from pulseloom.runtime import materialize
from pulseloom.signals import ACM, POINT_KEY, RRI, SENSOR, Points, Signal

REPORT_MONTHS = 6
ALERT_KEY = (*SENSOR, "signal", "minute_start")
ALERT_BAD_POINTS = 3
PANEL_COUNTS = ("n_rr", "n_x", "n_y", "n_z")


def filter_outlier_points(points: Points) -> Points:
    """Keep the points that have an outlier in any field."""
    return {
        signal: table.filter(signal.has_outlier()) for signal, table in points.items()
    }


def list_outliers(points: Points) -> DataFrame:
    """Return one row per point and out-of-range field."""

    def unpivot_outliers(signal: Signal, table: DataFrame) -> DataFrame:
        side = F.when(F.col("reading") < signal.low, "low").otherwise("high")
        readings = table.unpivot(
            list(POINT_KEY), list(signal.fields), "field", "reading"
        )
        return readings.filter(signal.is_outlier("reading")).withColumn("side", side)

    return union_all(
        unpivot_outliers(signal, table)
        for signal, table in filter_outlier_points(points).items()
    )


def count_by_user(points: Points) -> DataFrame:
    """Count outliers for each user who has any, with one column per field. Zero counts are null."""
    counts = (
        F.sum(F.when(signal.is_outlier(field), 1)).alias(f"{field}_outliers")
        for signal in points
        for field in signal.fields
    )
    outliers = union_all(
        table.select("user_id", *signal.fields)
        for signal, table in filter_outlier_points(points).items()
    )
    return outliers.groupBy("user_id").agg(*counts)


def daily_series(
    points: Points, start: datetime, end: datetime, user_id: str | None = None
) -> DataFrame:
    """Return zero-filled daily outlier counts from start to end for each user and field with outliers."""
    start, end = as_utc(start), as_utc(end)
    if start > end:
        raise ValueError(f"the range starts at {start}, after its end at {end}")

    def count_daily_outliers(signal: Signal, table: DataFrame) -> DataFrame:
        in_range = between(filter_by_user(table, user_id), start, end).withColumn(
            "day", utc_day("ts")
        )
        return aggregate_fields(
            in_range,
            signal.fields,
            ["user_id", "day"],
            lambda field: {"n": F.count_if(signal.is_outlier(field))},
        )

    # A series has at most one count per day of the range, so it fits in a map and needs no join.
    return (
        union_all(
            count_daily_outliers(signal, table)
            for signal, table in filter_outlier_points(points).items()
        )
        .filter(F.col("n") > 0)
        .groupBy("user_id", "field")
        .agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
        .withColumn(
            "day", F.explode(F.sequence(F.lit(start.date()), F.lit(end.date())))
        )
        .select(
            "user_id",
            "field",
            "day",
            F.coalesce(F.try_element_at("by_day", "day"), F.lit(0)).alias("n"),
        )
    )


def dashboard_panels(
    points: Points, start: datetime, end: datetime, user_id: str | None = None
) -> dict[str, DataFrame]:
    """Build an all-time summary panel and a daily count panel for each signal.

    All panels share one schema and are sorted by user descending, then by day.
    """

    def build_panel(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
        counts_by_column = {
            f"n_{field.split('_')[0]}": count for field, count in counts.items()
        }
        columns = (
            counts_by_column.get(name, F.lit(None)).cast("long").alias(name)
            for name in PANEL_COUNTS
        )
        return (
            df.groupBy("user_id", "day").agg(*columns).orderBy(F.desc("user_id"), "day")
        )

    totals = count_by_user({signal: points[signal] for signal in (RRI, ACM)})
    totals = totals.withColumn("day", F.lit(None).cast("date"))
    panels = {
        "summary": build_panel(
            totals,
            {field: F.max(f"{field}_outliers") for field in (*RRI.fields, *ACM.fields)},
        )
    }
    series = materialize(daily_series(points, start, end, user_id))
    for signal in points:
        counts = {
            field: F.max(F.when(F.col("field") == field, F.col("n")))
            for field in signal.fields
        }
        panels[signal.name] = build_panel(
            series.filter(F.col("field").isin(*signal.fields)), counts
        )
    return panels


def report_start(end: datetime, months: int = REPORT_MONTHS) -> datetime:
    """Subtract calendar months from ``end``, clamping the day to the end of the target month."""
    year, month = divmod(end.year * 12 + end.month - 1 - months, 12)
    return end.replace(
        year=year,
        month=month + 1,
        day=min(end.day, calendar.monthrange(year, month + 1)[1]),
    )


def quality_by_device(points: Points) -> DataFrame:
    """Count points, users, nulls and outliers per device and field to identify faulty hardware."""

    def aggregate_by_sensor(signal: Signal, table: DataFrame) -> DataFrame:
        def build_aggs(field: str) -> dict[str, Column]:
            return {
                "n_points": F.count("*"),
                "n_null": F.count_if(F.col(field).isNull()),
                "n_outliers": F.count_if(signal.is_outlier(field)),
            }

        return aggregate_fields(table, signal.fields, SENSOR, build_aggs)

    return (
        union_all(
            aggregate_by_sensor(signal, table) for signal, table in points.items()
        )
        .groupBy("device_address", "field")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_users"),
            F.sum("n_null").alias("n_null"),
            F.sum("n_outliers").alias("n_outliers"),
        )
        .withColumn(
            "outlier_share",
            F.try_divide("n_outliers", F.col("n_points") - F.col("n_null")),
        )
    )


def outlier_count_increments(points: Points) -> DataFrame:
    """Map each outlier point to a count of one, keyed by sensor, signal and minute."""
    return union_signal_points(
        filter_outlier_points(points), [*POINT_KEY, "ts"]
    ).select(
        "signal",
        *SENSOR,
        bucket_start("ts", MINUTE).alias("minute_start"),
        F.lit(1).cast("long").alias("n_bad"),
        F.col("ts_ns").alias("first_ts_ns"),
        F.col("ts_ns").alias("last_ts_ns"),
    )


def add_up_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial outlier counts per sensor, signal and minute. The result can be re-aggregated."""
    return tallies.groupBy(*ALERT_KEY).agg(
        F.sum("n_bad").alias("n_bad"),
        F.min("first_ts_ns").alias("first_ts_ns"),
        F.max("last_ts_ns").alias("last_ts_ns"),
    )

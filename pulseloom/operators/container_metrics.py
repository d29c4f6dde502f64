"""Dashboard aggregations over the metric samples shipped for each container.

Short-lived containers make the containers table grow, so it is broadcast only after a size check:
either Spark's auto-broadcast threshold or a measurement of the filtered subset.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, bucket_start, micros
from pulseloom.operators.frames import union_all
from pulseloom.operators.service import counter_rate, points_per_second
from pulseloom.runtime import broadcast_if_small

# The metric sets collected by the shipper, and which of their metrics are cumulative byte counters.
METRIC_SETS = (
    "container",
    "cpu",
    "diskio",
    "healthcheck",
    "info",
    "image",
    "memory",
    "network",
)
BYTE_COUNTERS = {
    "diskio": ("read_bytes", "write_bytes"),
    "network": ("in_bytes", "out_bytes"),
}

DATABASE_CONTAINER = "influxdb"
SLIDING_WINDOW = timedelta(minutes=5)


def metric_readings(
    events: DataFrame, metric_sets: Sequence[str] | None = METRIC_SETS
) -> DataFrame:
    """Explode samples to one row per metric, converting NaN to null. ``metric_sets=None`` selects all sets."""
    is_selected = (
        F.col("metricset").isNotNull()
        if metric_sets is None
        else F.col("metricset").isin(*metric_sets)
    )
    return (
        events.filter(is_selected)
        .select(
            "host",
            "container_id",
            "ts",
            "metricset",
            F.explode("metrics").alias("metric", "reading"),
        )
        .withColumn("reading", _nan_to_null(F.col("reading")))
    )


def cpu_readings(events: DataFrame) -> DataFrame:
    """Return container CPU readings, excluding null and NaN values."""
    return (
        events.filter((F.col("metricset") == "cpu") & F.col("container_id").isNotNull())
        .select(
            "host",
            "container_id",
            "ts",
            _metric_value("cpu", "total_pct").alias("cpu_pct"),
        )
        .filter(F.col("cpu_pct").isNotNull())
    )


def usage_by_minute(events: DataFrame, containers: DataFrame) -> DataFrame:
    """Compute mean and peak CPU and memory usage per container and minute."""
    cpu = _metric_value("cpu", "total_pct")
    memory = _metric_value("memory", "usage_bytes")
    aggregates = {
        "avg_cpu_pct": F.avg(cpu),
        "max_cpu_pct": F.max(cpu),
        "avg_memory_bytes": F.avg(memory),
        "max_memory_bytes": F.max(memory),
    }
    return (
        events.filter(
            F.col("metricset").isin("cpu", "memory") & F.col("container_id").isNotNull()
        )
        .groupBy("container_id", _minute())
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .dropna(how="all", subset=list(aggregates))
        .join(
            containers.select("container_id", "container_name"), "container_id", "left"
        )
        .select("container_id", "minute_start", "container_name", *aggregates)
    )


def running_containers(events: DataFrame) -> DataFrame:
    """Count the containers that reported metrics, per host and minute."""
    return (
        events.filter(F.col("metricset").isNotNull())
        .groupBy("host", _minute())
        .agg(F.count_distinct("container_id").alias("n_containers"))
    )


def database_usage(
    events: DataFrame, containers: DataFrame, container_name: str = DATABASE_CONTAINER
) -> DataFrame:
    """Aggregate every database container metric per host and minute."""
    return (
        metric_readings(
            _filter_by_container_name(events, containers, container_name),
            metric_sets=None,
        )
        .filter(F.col("reading").isNotNull())
        .groupBy("host", _minute(), "metricset", "metric")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("reading").alias("avg_value"),
            F.max("reading").alias("max_value"),
        )
    )


def io_rates(events: DataFrame) -> DataFrame:
    """Compute each container's disk and network throughput in bytes per second; null across a counter reset."""
    is_counter = F.lit(False)
    for metric_set, metrics in BYTE_COUNTERS.items():
        is_counter |= (F.col("metricset") == metric_set) & F.col("metric").isin(
            *metrics
        )
    counters = (
        metric_readings(events, list(BYTE_COUNTERS))
        .filter(
            is_counter
            & F.col("container_id").isNotNull()
            & F.col("reading").isNotNull()
        )
        .groupBy("container_id", "metric", "ts")
        .agg(F.max("reading").alias("reading"))
    )
    rate = F.col("bytes_per_second")
    rates = counter_rate(
        counters, ["container_id", "metric"], "reading", "bytes_per_second"
    )
    return rates.withColumn("bytes_per_second", F.when(rate >= 0, rate))


def load_profile(
    write_stats: DataFrame,
    runtime_stats: DataFrame,
    events: DataFrame,
    containers: DataFrame,
    container_name: str = DATABASE_CONTAINER,
) -> DataFrame:
    """Combine write rate, heap allocation and database container CPU usage per host and minute.

    The three series are unioned and aggregated once, which avoids two outer joins.
    """
    series = [
        points_per_second(write_stats).filter(F.col("points_per_second") >= 0),
        runtime_stats.filter(F.col("heap_alloc").isNotNull()).select(
            "host", "ts", "heap_alloc"
        ),
        _filter_by_container_name(
            cpu_readings(events), containers, container_name
        ).drop("container_id"),
    ]
    return (
        union_all(series)
        .groupBy("host", _minute())
        .agg(
            F.avg("points_per_second").alias("avg_points_per_second"),
            F.max("heap_alloc").alias("max_heap_alloc"),
            F.avg("cpu_pct").alias("avg_cpu_pct"),
        )
    )


def sliding_cpu(
    readings: DataFrame, window_duration: timedelta = SLIDING_WINDOW
) -> DataFrame:
    """Compute CPU usage per container over whole-minute sliding windows with a one-minute slide.

    Readings are pre-aggregated per minute, so only the partial aggregates are replicated across windows.
    """
    if window_duration < MINUTE or window_duration % MINUTE:
        raise ValueError(f"a window lasts whole minutes, not {window_duration}")
    minute_offset = F.explode(F.sequence(F.lit(1), F.lit(window_duration // MINUTE)))
    window_end = F.timestamp_micros(
        F.unix_micros("minute_start") + F.col("ahead").cast("long") * micros(MINUTE)
    )
    return (
        readings.groupBy("container_id", _minute())
        .agg(
            F.count("*").alias("n"),
            F.sum("cpu_pct").alias("total"),
            F.max("cpu_pct").alias("peak"),
        )
        .withColumn("ahead", minute_offset)
        .groupBy("container_id", window_end.alias("window_end"))
        .agg(
            F.sum("n").alias("n_readings"),
            (F.sum("total") / F.sum("n")).alias("avg_cpu_pct"),
            F.max("peak").alias("max_cpu_pct"),
        )
    )


def _minute() -> Column:
    return bucket_start("ts", MINUTE).alias("minute_start")


def _nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def _metric_value(metric_set: str, metric: str) -> Column:
    return F.when(
        F.col("metricset") == metric_set,
        _nan_to_null(F.try_element_at("metrics", F.lit(metric))),
    )


def _filter_by_container_name(
    df: DataFrame, containers: DataFrame, container_name: str
) -> DataFrame:
    container_ids = containers.filter(F.col("container_name") == container_name).select(
        "container_id"
    )
    return df.join(broadcast_if_small(container_ids), "container_id", "left_semi")

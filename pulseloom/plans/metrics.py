"""Dashboard queries for database statistics and container metrics."""

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import container_metrics, service
from pulseloom.sources.inputs import read_table, stream_table
from pulseloom.sources.store import Store
from pulseloom.streaming.monitoring import start_cpu_usage


def write_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points written per second for each database host."""
    return service.points_per_second(read_table(spark, data_dir, "write_stats"))


def gc_pause_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GC pause time, in nanoseconds per second, for each database host."""
    return service.pause_per_second(read_table(spark, data_dir, "runtime_stats"))


def runtime_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of heap usage, heap fragmentation, frees and system memory for each database host."""
    return service.memory_series(read_table(spark, data_dir, "runtime_stats"))


def write_error_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the write error readings for the service dashboard's single-stat panel."""
    return service.error_total(read_table(spark, data_dir, "write_stats"))


def service_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each database's uptime periods between restarts, with point and write error counts."""
    return service.find_lives(read_table(spark, data_dir, "write_stats"))


def scan_container_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all container metric sets in long format, with one row per reading."""
    return container_metrics.metric_readings(read_table(spark, data_dir, "beat_events"))


def container_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU and memory usage per container and minute."""
    return container_metrics.usage_by_minute(
        *_read_tables(spark, data_dir, "beat_events", "containers")
    )


def container_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count running containers per host and minute."""
    return container_metrics.running_containers(
        read_table(spark, data_dir, "beat_events")
    )


def container_io_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute disk and network throughput for each container."""
    return container_metrics.io_rates(read_table(spark, data_dir, "beat_events"))


def database_container_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every database container metric per host and minute."""
    return container_metrics.database_usage(
        *_read_tables(spark, data_dir, "beat_events", "containers")
    )


def database_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join database write rate, heap usage and CPU usage per host and minute to measure ingestion load."""
    tables = _read_tables(
        spark, data_dir, "write_stats", "runtime_stats", "beat_events", "containers"
    )
    return container_metrics.load_profile(*tables)


def stream_container_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming CPU usage over five-minute sliding windows and return the stored results."""
    store = Store.scratch(spark)
    start_cpu_usage(
        stream_table(spark, data_dir, "beat_events"), store
    ).awaitTermination()
    return store.table("cpu_usage").read().drop("day")


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]

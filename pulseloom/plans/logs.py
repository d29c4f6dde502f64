"""Parse, route, store and analyse the platform's own logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs.logs import load_backlog, ship_logs
from pulseloom.operators import container_logs, incidents, ingest_logs, log_routing
from pulseloom.operators.log_templates import assign_templates
from pulseloom.runtime import materialize
from pulseloom.sources.inputs import read_table, stream_table
from pulseloom.sources.store import Store
from pulseloom.streaming.monitoring import start_log_routing, start_unconfirmed_inputs


def parse_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the timestamp, signal type, direction and point count from each ingestion log line."""
    return ingest_logs.parse_lines(read_table(spark, data_dir, "ingest_log_lines"))


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile input and output point counts per hour and signal type to detect data loss during ingestion."""
    return ingest_logs.summarize_volume(
        parse_ingest_logs(spark, data_dir)
    ).withColumnRenamed("period_start", "hour_start")


def stream_unconfirmed_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ingestion log and return input batches with no matching output entry within one minute."""
    store = Store.scratch(spark)
    start_unconfirmed_inputs(
        stream_table(spark, data_dir, "ingest_log_lines"), store
    ).awaitTermination()
    return store.table("unconfirmed_inputs").read().drop("day")


def stream_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streams of log lines and Beats events to daily indexes and return a summary of each index."""
    store = Store.scratch(spark)
    lines = stream_table(spark, data_dir, "ingest_log_lines")
    beat_events = stream_table(spark, data_dir, "beat_events")
    start_log_routing(lines, beat_events, store).awaitTermination()
    return log_routing.describe_all_indexes(
        store.table("ingest_logs").read(), store.table("beat_events").read()
    )


def daily_index_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load Beats events into one index per shipper, version and day, and return a summary of each index."""
    store = Store.scratch(spark)
    load_backlog(read_table(spark, data_dir, "beat_events"), store)
    return log_routing.describe_event_indexes(store.table("beat_events").read())


def ship_container_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich log lines with container metadata, write them partitioned by day and return the stored rows."""
    store = Store.scratch(spark)
    ship_logs(
        read_table(spark, data_dir, "container_log_lines"),
        read_table(spark, data_dir, "containers"),
        store,
    )
    stage = F.try_element_at("container_labels", F.lit("stage"))
    events = store.table("container_logs").read().withColumn("stage", stage)
    return events.drop("container_labels", "run_no", "file_line", "day")


def container_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of log lines written to stderr per image and hour to detect failing releases."""
    return container_logs.error_rates(
        _container_events(spark, data_dir), read_table(spark, data_dir, "containers")
    )


def container_incidents(
    spark: SparkSession, data_dir: str, before: timedelta = incidents.ERROR_LOOKBACK
) -> DataFrame:
    """Group each container's consecutive failed health checks into incidents, with recovery time and related errors."""
    detected = incidents.find_incidents(read_table(spark, data_dir, "beat_events"))
    with_errors = materialize(
        incidents.add_errors(detected, _container_events(spark, data_dir), before)
    )
    container_names = read_table(spark, data_dir, "containers").select(
        "container_id", "container_name"
    )
    return container_logs.add_container_details(
        with_errors, container_names, spread_by=["start_ts"]
    ).select(
        "container_id",
        "start_ts",
        "end_ts",
        "recovered_ts",
        "container_name",
        "n_checks",
        "n_errors",
        "first_error",
    )


def approx_frequent_log_messages(
    spark: SparkSession, data_dir: str, share: float = container_logs.MIN_PATTERN_SHARE
) -> DataFrame:
    """Estimate the most frequent message patterns in the container logs."""
    return container_logs.frequent_patterns(_container_events(spark, data_dir), share)


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a learned template to each container log line to help detect new message types."""
    return assign_templates(_container_events(spark, data_dir))


def _container_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return container_logs.parse_records(
        read_table(spark, data_dir, "container_log_lines")
    )

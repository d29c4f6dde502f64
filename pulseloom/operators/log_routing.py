"""Route log lines and log shipper events to daily indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.log_text import daily_index_name
from pulseloom.operators.frames import union_all
from pulseloom.operators.ingest_logs import filter_log_file_lines, parse_messages
from pulseloom.schemas import LINE_KEY

# Stored event types and the index name prefix for ingestion logs.
INGESTION_LOG = "personal_logs"
CONTAINER_EVENT = "docker_containers_logs"
INGESTION_INDEX = "logstash"


def as_events(lines: DataFrame) -> DataFrame:
    """Convert ingestion log lines to events, using the read time as the event timestamp."""
    return (
        filter_log_file_lines(lines)
        .withColumnRenamed("read_at", "ts")
        .withColumn("event_type", F.lit(INGESTION_LOG))
    )


def merge_inputs(lines: DataFrame, shipped_events: DataFrame) -> DataFrame:
    """Union log file lines and log shipper events into one event stream."""
    return union_all([as_events(lines), shipped_events])


def route_ingestion_logs(events: DataFrame) -> DataFrame:
    """Parse ingestion log events and add ``index_name``. ``read_at`` holds the event timestamp."""
    logs = events.filter(F.col("event_type") == INGESTION_LOG).select(
        *LINE_KEY, F.col("ts").alias("read_at"), "message"
    )
    return parse_messages(logs).withColumn(
        "index_name", daily_index_name("read_at", F.lit(INGESTION_INDEX))
    )


def route_container_events(events: DataFrame) -> DataFrame:
    """Select container events and add ``index_name``. Events with a null type count as container events."""
    container_events = events.filter(
        F.col("event_type").isNull() | (F.col("event_type") == CONTAINER_EVENT)
    )
    return container_events.withColumn(
        "index_name", daily_index_name("ts", F.col("beat"), F.col("beat_version"))
    )


def describe_event_indexes(container_events: DataFrame) -> DataFrame:
    """Return the event count, message count and time range of each container event index."""
    return container_events.groupBy("index_name").agg(
        F.count("*").alias("n_events"),
        F.count("message").alias("n_messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def describe_all_indexes(
    ingestion_logs: DataFrame, container_events: DataFrame
) -> DataFrame:
    """Count events, parsed lines and reported points for each ingestion log and container event index."""
    events = union_all(
        [
            ingestion_logs.select("index_name", "parse_ok", "n_points"),
            container_events.select("index_name"),
        ]
    )
    return events.groupBy("index_name").agg(
        F.count("*").alias("n_events"),
        F.count_if("parse_ok").alias("n_parsed"),
        F.sum(F.col("n_points").cast("decimal(20,0)"))
        .try_cast("long")
        .alias("n_points"),
    )

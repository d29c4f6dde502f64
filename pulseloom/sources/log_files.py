"""Read hosts' completed log files and the JSON Lines event files written by shippers."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.operators.ingest_logs import LOG_SUFFIX
from pulseloom.operators.series import SLICE, with_position
from pulseloom.runtime import materialize
from pulseloom.schemas import LINE_KEY, SCHEMAS
from pulseloom.sources.files import decode_uri, escape_glob, create_file_stream_reader

_LOG_READER_OPTIONS = {"pathGlobFilter": f"*{LOG_SUFFIX}", "recursiveFileLookup": True}


def read_log_lines(spark: SparkSession, folder: str, host: str) -> DataFrame:
    """Read all log files under a folder as numbered lines, in the ``ingest_log_lines`` schema.

    A large file is split across tasks, so line numbers are derived from the line count of each split.
    """
    lines = spark.read.text(
        escape_glob(folder), lineSep="\n", **_LOG_READER_OPTIONS
    ).select(
        *_file_columns(host),
        F.col("_metadata.file_block_start").alias(SLICE),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("message"),
    )
    indexed_lines = with_position(materialize(lines), ["log_path"], ["read_order"])
    return indexed_lines.withColumn("line_no", F.col("n_before") + 1).select(
        *LINE_KEY, "read_at", "message"
    )


def read_shipped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read shipped JSON Lines events into the ``beat_events`` columns, plus the full ``document``."""
    return _load_shipped_events(spark.read, folder)


def stream_shipped_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream shipped logs and metrics as their files land in a folder."""
    return _load_shipped_events(create_file_stream_reader(spark), folder)


def stream_shipped_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each non-blank ``line`` as files land in a folder."""
    return _load_shipped_lines(create_file_stream_reader(spark), folder)


def _load_shipped_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    return (
        reader.text(escape_glob(folder)).toDF("line").filter(F.col("line").rlike(r"\S"))
    )


def _load_shipped_events(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Parse each line as an event. A line that doesn't match the schema keeps its raw text as its message."""
    options = {"timeZone": "UTC", "columnNameOfCorruptRecord": "unreadable"}
    event_col = F.from_json(
        "line", f"{SCHEMAS['beat_events']}, unreadable string", options
    )
    parsed = with_column_evaluated_once(
        _load_shipped_lines(reader, folder), "event", event_col
    )
    events = parsed.select("event.*", F.try_parse_json("line").alias("document"))
    return events.withColumn("message", F.coalesce("unreadable", "message")).drop(
        "unreadable"
    )


def _file_columns(host: str) -> list[Column]:
    return [
        F.lit(host).alias("host"),
        decode_uri("_metadata.file_path").alias("log_path"),
        F.col("_metadata.file_modification_time").alias("read_at"),
    ]

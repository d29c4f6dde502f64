"""Parse, validate and unpack uploads.

An upload is a row with a ``file_name`` and the file's text as ``body``. Each file is validated as a
whole before its lines are exploded, so neither step needs a shuffle. Large, static column expressions
are cached because streaming queries reuse them in every micro-batch.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.iso_time import iso_to_ns
from pulseloom.functions.json_text import parse_object
from pulseloom.functions.sample_lines import lines_are_valid, parse_sample_values
from pulseloom.functions.times import HOUR, bucket_start
from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.runtime import get_parallelism
from pulseloom.signals import SIGNALS, Signal

WRITTEN = "written"
FAILED = "failed"

# Failure reason for a valid file whose points could not be written to the store.
WRITE_ERROR = "write_error"

_TAGS_SCHEMA = "type string, user string, device_address string"
ENVELOPE_SCHEMA = f"{_TAGS_SCHEMA}, data array<string>"


def parse_envelopes(uploads: DataFrame) -> DataFrame:
    """Add ``readable`` and the parsed envelope fields: signal_type, user_id, device_address and lines."""
    parsed = with_column_evaluated_once(uploads, "_envelope", _envelope())
    envelope = F.col("_envelope")
    return parsed.withColumns(
        {
            "readable": envelope.isNotNull(),
            "signal_type": envelope["type"],
            "user_id": envelope["user"],
            "device_address": envelope["device_address"],
            "lines": envelope["data"],
        }
    ).drop("_envelope")


@cache
def _envelope() -> Column:
    # The fallback parse runs only for malformed files. It recovers the tags when data is not an array.
    tags_only = parse_object(F.col("body"), _TAGS_SCHEMA).withField(
        "data", F.lit(None).cast("array<string>")
    )
    return F.coalesce(parse_object(F.col("body"), ENVELOPE_SCHEMA), tags_only)


def upload_owner() -> Column:
    """Return the user from an upload's envelope, falling back to the file name prefix."""
    return F.coalesce(_envelope()["user"], F.substring_index("file_name", "_", 1))


def validate(uploads: DataFrame, unknown_as: Signal | None = None) -> DataFrame:
    """Parse and validate each file, adding ``status``, the failure ``reason`` and ``n_samples``.

    One invalid line fails the whole file. The signal type comes from the envelope, never the file name.
    A file of an unknown type fails unless ``unknown_as`` specifies a fallback signal.
    """
    parsed = parse_envelopes(uploads)
    if unknown_as is not None:
        resolved_type = F.when(
            ~has_signal_type(*SIGNALS), unknown_as.upload_type
        ).otherwise(F.col("signal_type"))
        parsed = parsed.withColumn("signal_type", resolved_type)
    validated = with_column_evaluated_once(parsed, "reason", _failure_reason())
    is_valid = F.col("reason").isNull()
    return validated.withColumns(
        {
            "status": F.when(is_valid, WRITTEN).otherwise(FAILED),
            "n_samples": F.when(is_valid, F.size("lines")).otherwise(0).cast("long"),
        }
    )


@cache
def _failure_reason() -> Column:
    signal_type = F.col("signal_type")
    has_missing_tags = (
        signal_type.isNull()
        | F.col("user_id").isNull()
        | F.col("device_address").isNull()
    )
    reason = F.when(has_missing_tags, "open_error")
    for signal in SIGNALS:
        has_invalid_lines = ~lines_are_valid(F.col("lines"), signal)
        reason = reason.when(
            signal_type == signal.upload_type,
            F.when(has_invalid_lines, "convert_error"),
        )
    return reason.otherwise("unknown_type")


def has_signal_type(*signals: Signal) -> Column:
    """Check whether a parsed file's declared type matches any of the given signals."""
    return F.col("signal_type").isin([signal.upload_type for signal in signals])


def filter_valid_files(validated: DataFrame, *signals: Signal) -> DataFrame:
    """Return the files of the given signals that passed validation."""
    return validated.filter(has_signal_type(*signals) & F.col("reason").isNull())


def repartition_by_file(files: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Repartition by file name before exploding lines, so per-file windows and groupings need no further shuffle."""
    return files.repartition(
        max(min_partitions, get_parallelism(files.sparkSession)), "file_name"
    )


def unpack_times(files: DataFrame) -> DataFrame:
    """Explode valid files into one row per line, with ``pos``, ``tokens`` and ``raw_ts_ns``."""
    return (
        files.select("*", F.posexplode("lines").alias("pos", "line"))
        .withColumn("tokens", F.split("line", " "))
        .withColumn("_time", F.substring_index("line", " ", 1))
        .withColumn("raw_ts_ns", _raw_time())
        .drop("lines", "line", "body", "_time")
    )


@cache
def _raw_time() -> Column:
    return iso_to_ns(F.col("_time"))


def unpack(files: DataFrame, signal: Signal) -> DataFrame:
    """Parse a signal's valid files into one typed sample per line, with ``pos`` and ``raw_ts_ns``."""
    return (
        unpack_times(files)
        .withColumns(parse_sample_values(F.col("tokens"), signal))
        .drop("tokens")
    )


def run_hour() -> Column:
    """Return the start time of the hourly run that an upload belongs to."""
    return bucket_start("received_at", HOUR)

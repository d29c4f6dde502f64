"""Parse and aggregate container logs, stored as JSON Lines in a directory named after the container."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.iso_time import try_iso_to_timestamp
from pulseloom.functions.json_text import parse_object
from pulseloom.functions.log_text import parent_folder, strip_trailing_newline
from pulseloom.functions.times import HOUR, bucket_start
from pulseloom.operators.frames import with_column_evaluated_once
from pulseloom.operators.hot_keys import attach
from pulseloom.schemas import LINE_KEY

LOG_RECORD_SCHEMA = "log string, stream string, time string"
MIN_PATTERN_SHARE = 0.01


def parse_records(lines: DataFrame) -> DataFrame:
    """Deduplicate log lines and parse them into events. Malformed lines keep their raw text as the message."""
    return parse_raw_lines(lines.select(*LINE_KEY, "raw_line").distinct())


def parse_raw_lines(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with the parsed event columns."""
    record = F.col("record")
    return with_column_evaluated_once(
        lines, "record", parse_object(F.col("raw_line"), LOG_RECORD_SCHEMA)
    ).select(
        *lines.drop("raw_line").columns,
        parent_folder(F.col("log_path")).alias("container_id"),
        record.isNotNull().alias("parse_ok"),
        try_iso_to_timestamp(record["time"]).alias("ts"),
        record["stream"].alias("stream_name"),
        F.when(record.isNull(), F.col("raw_line"))
        .otherwise(strip_trailing_newline(record["log"]))
        .alias("message"),
    )


def add_container_details(
    events: DataFrame, containers: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Left join container metadata, excluding ``host``, onto events. Unmatched events are kept.

    If ``containers`` is too large to broadcast, the join is salted on ``spread_by`` to handle high-volume containers.
    """
    return attach(
        events, containers.drop("host"), ["container_id"], spread_by, how="left"
    )


def error_rates(events: DataFrame, containers: DataFrame) -> DataFrame:
    """Compute the fraction of lines written to stderr, per image and hour."""
    container_counts = (
        events.groupBy("container_id", bucket_start("ts", HOUR).alias("hour_start"))
        .agg(
            F.count("ts").alias("n_lines"),
            F.count_if(F.col("stream_name") == "stderr").alias("n_errors"),
        )
        .filter(F.col("n_lines") > 0)
    )
    return (
        add_container_details(
            container_counts,
            containers.select("container_id", "image"),
            spread_by=["hour_start"],
        )
        .groupBy(F.coalesce("image", F.lit("unknown")).alias("image"), "hour_start")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("container_id").alias("n_containers"),
            F.sum("n_errors").alias("n_errors"),
        )
        .withColumn("error_share", F.col("n_errors") / F.col("n_lines"))
    )


def frequent_patterns(
    events: DataFrame, min_share: float = MIN_PATTERN_SHARE
) -> DataFrame:
    """Find the message patterns (digits masked) that make up at least ``min_share`` of the parsed lines.

    Counts come from a fixed-size frequent-items sketch, so rare patterns are never shuffled.
    Its error is below a tenth of ``min_share``: no pattern that reaches the threshold is missed,
    and none below half of it is reported.
    """
    pattern = F.regexp_replace("message", "[0-9]+", "#")
    top_k = F.call_function(
        "approx_top_k",
        pattern,
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(40 / min_share)),
    )
    return (
        events.filter(F.col("parse_ok") & F.col("message").isNotNull())
        .agg(top_k.alias("heaviest"), F.count("*").alias("n_total"))
        .select(F.inline("heaviest").alias("pattern", "n_lines"), "n_total")
        .filter(F.col("n_lines") >= 0.75 * min_share * F.col("n_total"))
        .drop("n_total")
    )

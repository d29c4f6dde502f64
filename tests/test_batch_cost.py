"""Test that a small batch reads and writes only the affected partitions of a table with a long history."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseloom.functions.times import DAY, MINUTE, timestamp_from_ns
from pulseloom.jobs.energy import update_energy
from pulseloom.jobs.ingest import (
    ingest,
    ingest_folder,
    pending_uploads,
    filter_unprocessed_uploads,
)
from pulseloom.operators.container_logs import add_container_details
from pulseloom.signals import ACM, RRI
from pulseloom.sources.inbox import COMPLETION_MARKER
from pulseloom.sources.inputs import stream_table
from pulseloom.sources.store import Store
from pulseloom.sources.table import Table
from pulseloom.streaming.monitoring import start_cpu_usage, start_unconfirmed_inputs
from pulseloom.streaming.points import start_beat_sessions, start_daily_counts
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    MS,
    SECOND_NS,
    T0,
    make_arrow_table,
    body,
    append_stream_file,
    make_df,
    format_iso_timestamp,
    make_point,
    collect_sorted_rows,
    settings,
    make_upload,
    without_broadcasts,
)
from tests.comparing import get_physical_plan, shuffled_stored_columns

NOON = MIDNIGHT + DAY / 2
NOON_NS = T0 + DAY_NS // 2
HISTORY = [(day, f"k{i}") for day in range(-8, 9) for i in range(5)]


@dataclass
class BatchCost:
    partitions_read: set[str] = field(default_factory=set)
    rows_written: int = 0


@contextmanager
def measured(store: Store) -> Iterator[BatchCost]:
    """Track the day partitions read from and the number of rows written to stored tables within the block."""
    cost = BatchCost()
    original_scan = Table._scan
    files_before = set(Path(store.root).rglob("*.parquet"))

    def scan_spy(table, paths, **kwargs):
        cost.partitions_read.update(
            path.split("/")[1] for path in paths if "/day=" in path
        )
        return original_scan(table, paths, **kwargs)

    with patch.object(Table, "_scan", scan_spy):
        yield cost
    cost.rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in set(Path(store.root).rglob("*.parquet")) - files_before
    )


def days(*offsets: int) -> set[str]:
    return {f"day={(MIDNIGHT + offset * DAY).date()}" for offset in offsets}


def shuffled_columns(df) -> str:
    return " ".join(
        node for node in get_physical_plan(df).split("\n\n")[1:] if ") Exchange" in node
    )


def test_single_point_upsert_does_not_rewrite_whole_partition(spark, store):
    random_columns = {field: F.rand(seed) for seed, field in enumerate(ACM.fields)}
    key_columns = {
        "user_id": F.concat(F.lit("u"), F.col("id") % 40),
        "device_address": F.lit("a"),
        "ts_ns": T0 + F.col("id") * MS,
    }
    table = store.points(ACM)
    table.upsert(
        spark.range(400_000)
        .withColumns(random_columns | key_columns)
        .withColumn("ts", timestamp_from_ns("ts_ns"))
    )
    files_before = set(table.read().inputFiles())
    for x in (7, 8):
        with measured(store) as cost:
            table.upsert(
                make_df(
                    spark, ACM.table, [make_point(ACM, T0 + 7 * MS, x, 0, 0, user="u7")]
                )
            )
        assert cost.rows_written < 100_000
    assert len(files_before - set(table.read().inputFiles())) == 1
    assert (
        table.read().count(),
        collect_sorted_rows(table.read().filter("x_acm > 1"), "x_acm"),
    ) == (400_000, [(8,)])


def test_incremental_energy_update_skips_earlier_partitions(spark, store):
    def upsert_days(*offsets):
        points = [
            make_point(ACM, NOON_NS + day * DAY_NS + n * 10 * MS, n % 2, 0, 0)
            for day in offsets
            for n in range(300)
        ]
        store.points(ACM).upsert(make_df(spark, ACM.table, points))

    upsert_days(-3, -2, -1)
    update_energy(store.points(ACM), store)
    upsert_days(0)
    with measured(store) as cost:
        update_energy(store.points(ACM), store)
    assert cost == BatchCost(days(0), rows_written=2)
    assert store.energy("5s").read().count() == 4


def beat(day, key, second=0):
    return make_point(RRI, NOON_NS + day * DAY_NS + second * SECOND_NS, 800, user=key)


def reading(day, key, minute=0):
    ts = NOON + day * DAY + minute * MINUTE
    return {
        "ts": ts,
        "host": "h",
        "container_id": key,
        "metricset": "cpu",
        "metrics": {"total_pct": 1},
    }


def entry(day, key, direction="input"):
    message = (
        f"{NOON + day * DAY:%b %d %Y, %H:%M:%S} : monitoring-RrInterval-{direction} : 1"
    )
    return (key, f"/{direction}-json.log", day + 100, NOON, message)


def count_beats(beats, store):
    return start_daily_counts({RRI: beats}, store)


@pytest.mark.parametrize(
    ("start", "source", "row", "late_row", "expected"),
    [
        (count_beats, RRI.table, beat, beat(-4, "k2", 1), BatchCost(days(-4), 5)),
        (
            start_beat_sessions,
            RRI.table,
            beat,
            beat(-4, "k2", 1),
            BatchCost(days(-4, -3), 5),
        ),
        (
            start_cpu_usage,
            "beat_events",
            reading,
            reading(-4, "k2", 30),
            BatchCost(days(-4), 1 + 5),
        ),
        (
            start_unconfirmed_inputs,
            "ingest_log_lines",
            entry,
            entry(-4, "k2", "output"),
            BatchCost(days(-4), 1 + 4),
        ),
    ],
)
def test_late_row_reprocesses_only_affected_partitions(
    spark, store, tmp_path, start, source, row, late_row, expected
):
    for batch in ([row(*day_and_key) for day_and_key in HISTORY], [late_row]):
        append_stream_file(tmp_path, source, make_arrow_table(source, batch))
        with measured(store) as cost:
            start(stream_table(spark, str(tmp_path), source), store).awaitTermination()
    assert cost == expected


def test_incremental_ingest_skips_processed_files_and_completed_folders(
    spark, store, tmp_path
):
    inbox = tmp_path / "inbox"
    for folder in (f"09/{COMPLETION_MARKER}", "10"):
        (inbox / folder).mkdir(parents=True)
    processed_files = [inbox / name for name in ("loose", "09/a", "10/b")]
    for file in processed_files:
        file.write_text("{}")
    ingest_folder(str(inbox), store)

    for file in processed_files:
        os.utime(file, (0, 1))
    for name in ("09/behind the seal", "10/late"):
        (inbox / name).write_text("new")
    with without_broadcasts(spark), pending_uploads(str(inbox), store) as pending_df:
        assert "file_name" in shuffled_columns(
            pending_df
        ) and "body" not in shuffled_columns(pending_df)
        assert collect_sorted_rows(pending_df, "file_name", "body") == [("late", "new")]
    assert [file.stat().st_atime for file in processed_files] == [0, 0, 0]


def test_filtering_against_ledger_does_not_shuffle_uploads(spark):
    uploads_df = make_df(
        spark, "uploads", [make_upload("old", "a"), make_upload("new", "b")]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pending_df = filter_unprocessed_uploads(
            uploads_df,
            make_df(spark, "file_name string, status string", [("old", "written")]),
        )
        assert shuffled_columns(pending_df) == ""
        assert collect_sorted_rows(pending_df, "body") == [("b",)]


def test_skewed_container_key_is_distributed_across_partitions_without_broadcast(spark):
    events_df = spark.range(8000).select(
        F.col("id").alias("line_no"), F.when(F.col("id") > 0, "c").alias("container_id")
    )
    containers_df = make_df(
        spark, "containers", [("c", "h", "name", "image", {"role": "db"})]
    )
    with without_broadcasts(spark), settings(
        spark, {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = add_container_details(
            events_df, containers_df, spread_by=["line_no"]
        )
        partition_counts_df = joined_df.groupBy(
            F.spark_partition_id().alias("task")
        ).agg(F.count("*").alias("n"), F.count("image").alias("known"))
        row_counts, matched_counts = zip(
            *collect_sorted_rows(partition_counts_df, "n", "known"), strict=True
        )
    assert (sum(row_counts), sum(matched_counts)) == (8000, 7999) and max(
        row_counts
    ) < 2700


def test_large_ingest_shuffles_only_key_columns_of_stored_points(spark, store):
    store.write_points(
        ACM,
        make_df(
            spark, ACM.table, [make_point(ACM, T0 + n * MS, n, 0, 0) for n in range(3)]
        ),
    )
    uploads_df = make_df(
        spark,
        "uploads",
        [
            make_upload(
                "f",
                body(
                    ACM,
                    [f"{format_iso_timestamp(T0 + n * MS)} 9 0 0 2G" for n in (1, 3)],
                ),
            )
        ],
    )
    with without_broadcasts(spark), shuffled_stored_columns(spark) as shuffled:
        ingest(uploads_df, store, [ACM])
    assert "ts_ns" in shuffled and "x_acm" not in shuffled
    stored_rows = collect_sorted_rows(store.points(ACM).read(), "ts_ns", "x_acm")
    assert stored_rows == [(T0 + n * MS, x) for n, x in enumerate([0, 9, 2, 9])]

"""Tests that each stream converges to its batch result despite out-of-order rows and interruptions."""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pulseloom.plans.catalog import all_queries
from pulseloom.signals import RRI, SIGNALS
from pulseloom.sources.inputs import stream_table
from pulseloom.streaming.monitoring import start_unconfirmed_inputs
from pulseloom.streaming.points import start_beat_sessions
from pulseloom.streaming.uploads import start_ingestion
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    MS,
    SECOND_NS,
    T0,
    make_arrow_table,
    body,
    append_stream_file,
    format_iso_timestamp,
    moment,
    make_point,
    collect_sorted_rows,
    make_upload,
)
from tests.stopping import stopped_before

SIGNAL_TABLES = [signal.table for signal in SIGNALS]


@dataclass
class StreamCase:
    query: str
    inputs: list[str]
    stop: Callable
    at_table: str


def test_overwritten_beat_is_restored_when_a_late_file_shifts_the_conflicting_beat(
    spark, store, tmp_path
):
    def ingest(*files):
        append_stream_file(tmp_path, "uploads", make_arrow_table("uploads", files))
        start_ingestion(
            stream_table(spark, str(tmp_path), "uploads"), store
        ).awaitTermination()
        return collect_sorted_rows(store.points(RRI).read(), "ts_ns", "file_name")

    next_hour = MIDNIGHT + timedelta(hours=1)
    first_upload = make_upload("z", body(RRI, [f"{format_iso_timestamp(T0)} 500"]))
    assert ingest(
        first_upload,
        make_upload("b", body(RRI, [f"{format_iso_timestamp(T0)} 700"]), next_hour),
        make_upload("bad", ""),
    ) == [(T0, "b")]
    with stopped_before(f"{store.root}/ledger"):
        ingest(
            make_upload(
                "a",
                body(RRI, [f"{format_iso_timestamp(T0 - SECOND_NS)} 600"]),
                next_hour,
            )
        )
    assert ingest(first_upload) == [
        (T0 - SECOND_NS, "a"),
        (T0 - 300 * MS, "b"),
        (T0, "z"),
    ]
    assert collect_sorted_rows(store.table("ledger").read(), "file_name") == [
        ("a",),
        ("b",),
        ("bad",),
        ("z",),
    ]
    assert collect_sorted_rows(
        store.table("quarantine").read(), "file_name", "reason"
    ) == [("bad", "open_error")]


def test_running_stream_merges_sessions_across_a_month_boundary(spark, store, tmp_path):
    february_start_ns = T0 + 2 * DAY_NS

    def ingest_and_read_sessions(*seconds):
        beats = [
            make_point(RRI, february_start_ns + second * SECOND_NS, 800)
            for second in seconds
        ]
        append_stream_file(tmp_path, RRI.table, make_arrow_table(RRI.table, beats))
        query.processAllAvailable()
        return collect_sorted_rows(
            store.table("rri_sessions").read(), "start_ts", "n_beats"
        )

    (tmp_path / f"{RRI.table}.parquet").mkdir()
    query = start_beat_sessions(
        stream_table(spark, str(tmp_path), RRI.table),
        store,
        every=timedelta(seconds=0.2),
    )
    try:
        assert [n_beats for _, n_beats in ingest_and_read_sessions(-4, -2, 1, 3)] == [
            2,
            2,
        ]
        assert ingest_and_read_sessions(0) == [
            (moment(february_start_ns - 4 * SECOND_NS), 5)
        ]
    finally:
        query.stop()


def test_late_beat_is_merged_into_a_session_that_ends_days_later(
    spark, store, tmp_path
):
    for hours in (range(0, 100, 2), [1, -30]):
        beats = [make_point(RRI, T0 + hour * 3600 * SECOND_NS, 800) for hour in hours]
        append_stream_file(tmp_path, RRI.table, make_arrow_table(RRI.table, beats))
        stream_df = stream_table(spark, str(tmp_path), RRI.table)
        start_beat_sessions(stream_df, store, gap=timedelta(hours=3)).awaitTermination()
    assert collect_sorted_rows(store.table("rri_sessions").read(), "n_beats") == [
        (1,),
        (51,),
    ]


def test_log_line_with_an_extreme_year_does_not_fail_the_monitoring_stream(
    spark, store, tmp_path
):
    logged_times = ["Jan 1 0000, 0:0:0", "Jan 1 0001, 0:0:0", "Dec 31 9999, 23:59:59"]
    for i, direction in enumerate(["input", "output"]):
        messages = [
            f"{time} : monitoring-RrInterval-{direction} : 1"
            for time in logged_times[: 3 - i]
        ]
        lines = [
            ("h", f"/{direction}-json.log", n, MIDNIGHT, message)
            for n, message in enumerate(messages, 1)
        ]
        append_stream_file(
            tmp_path, "ingest_log_lines", make_arrow_table("ingest_log_lines", lines)
        )
        start_unconfirmed_inputs(
            stream_table(spark, str(tmp_path), "ingest_log_lines"), store
        ).awaitTermination()
    assert collect_sorted_rows(store.table("unconfirmed_inputs").read(), "line_no") == [
        (3,)
    ]

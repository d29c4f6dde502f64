"""Tests for reading directories of uploads, log files and shipped events. All data is synthetic."""

import json
import os
import time

import pytest

from pulseloom.functions.times import DAY
from pulseloom.jobs.logs import tail_logs
from pulseloom.plans.uploads import scan_envelopes
from pulseloom.sources.inbox import list_inbox, read_bodies, read_inbox
from pulseloom.sources.log_files import read_log_lines, read_shipped_events
from pulseloom.streaming.monitoring import start_event_loading
from pulseloom.streaming.uploads import start_inbox_ingestion
from tests.building import MIDNIGHT, collect_sorted_rows, settings
from tests.stopping import stopped_after, stopped_before


def test_read_inbox_returns_one_row_per_file(spark, tmp_path):
    assert read_inbox(spark, str(tmp_path)).count() == 0
    files = {
        "u1_RrInterval_1.json": '{\n "user": "ü"}',
        "u1_RrInterval_2.json": "",
        "a b+%41[1]": "x",
        "e%20 +": "",
    }
    files |= {
        "_u_1.json": "{",
        ".u_1.json": "{",
        "u:1.json": "{",
        "x._COPYING_": "",
        "plain.gz": "text",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    assert collect_sorted_rows(
        read_inbox(spark, str(tmp_path)), "file_name", "body"
    ) == sorted(files.items())

    envelopes_df = scan_envelopes(
        spark, "", inbox=str(tmp_path), pattern="*RrInterval*"
    )
    assert collect_sorted_rows(
        envelopes_df, "file_name", "n_bytes", "readable", "user_id"
    ) == [
        ("u1_RrInterval_1.json", 16, True, "ü"),
        ("u1_RrInterval_2.json", 0, False, None),
    ]


def test_read_bodies_returns_null_body_for_unreadable_file(spark, tmp_path):
    (tmp_path / "a").write_text("{}")
    files_df = list_inbox(spark, str(tmp_path)).files
    assert collect_sorted_rows(
        read_bodies(files_df, str(tmp_path / "elsewhere")), "file_name", "body"
    ) == [("a", None)]


def test_inbox_stream_records_old_empty_and_binary_files(store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, content, age_seconds in [
        ("_recent", b"\xff\x00", 0),
        ("months old", b"", 90 * 86_400),
    ]:
        (inbox / name).write_bytes(content)
        os.utime(inbox / name, (time.time() - age_seconds,) * 2)
        start_inbox_ingestion(str(inbox), store).awaitTermination()
    outcomes = collect_sorted_rows(store.table("ledger").read(), "file_name", "reason")
    assert outcomes == [("_recent", "open_error"), ("months old", "open_error")]
    assert collect_sorted_rows(
        store.table("quarantine").read().selectExpr("binary(body) AS bytes")
    ) == [(b"",), (b"\xff\x00",)]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    lines = [f"line {number}" if number % 7 else "" for number in range(1, 3001)]
    (tmp_path / "a +b").mkdir()
    (tmp_path / "a +b" / "x-json.log").write_text("\n".join(lines) + "\n")
    (tmp_path / "x-json.log.bak").write_text("left out\n")

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        lines_df = read_log_lines(spark, str(tmp_path), "h")
    assert collect_sorted_rows(lines_df, "line_no", "message") == list(
        enumerate(lines, 1)
    )
    assert set(collect_sorted_rows(lines_df, "host", "log_path")) == {
        ("h", f"file:{tmp_path}/a +b/x-json.log")
    }


@pytest.mark.parametrize("stop", [stopped_before, stopped_after])
def test_appended_lines_are_stored_exactly_once_across_restart_and_midnight(
    store, tmp_path, stop
):
    log_path = tmp_path / "logs" / "a-json.log"
    log_path.parent.mkdir()

    def append_and_run(text, day_offset):
        with log_path.open("a", newline="") as file:
            file.write(text)
        tail_logs(
            str(log_path.parent), store, "h", MIDNIGHT + day_offset * DAY, block_bytes=4
        )

    append_and_run("one\n\nhalf", 0)
    with stop(f"{store.root}/ingest_logs"):
        append_and_run(" of a ünique line\r\n", 0)
    append_and_run("one\n", 1)
    append_and_run("", 2)
    stored_rows = collect_sorted_rows(
        store.table("ingest_logs").read(), "line_no", "message"
    )
    assert stored_rows == [
        (1, "one"),
        (2, ""),
        (3, "half of a ünique line\r"),
        (4, "one"),
    ]


def test_rotated_log_is_read_from_start(store, tmp_path):
    log_path = tmp_path / "logs" / "h" / "a-json.log"
    log_path.parent.mkdir(parents=True)
    for text in ("old\n", "new and longer\n"):
        log_path.write_text(text)
        tail_logs(str(tmp_path / "logs"), store)
    stored_rows = collect_sorted_rows(
        store.table("ingest_logs").read(),
        "line_no",
        "run_no",
        "host",
        "log_path",
        "message",
    )
    assert stored_rows == [
        (1, 1, "h", "a-json.log", "old"),
        (2, 2, "h", "a-json.log", "new and longer"),
    ]


def test_incremental_event_loading_creates_no_duplicates(store, tmp_path):
    events_dir = tmp_path / "events"
    events_dir.mkdir()
    for name, age_seconds in {"recent": 0, "months old": 90 * 86_400}.items():
        events = [
            {"ts": "2024-01-30T00:00:00", "message": name, "event_type": event_type}
            for event_type in (None, "personal_logs")
        ]
        (events_dir / name).write_text("\n".join(map(json.dumps, events)))
        os.utime(events_dir / name, (time.time() - age_seconds,) * 2)
        start_event_loading(str(events_dir), store).awaitTermination()
    for table in ("beat_events", "ingest_logs"):
        assert collect_sorted_rows(store.table(table).read(), "message") == [
            ("months old",),
            ("recent",),
        ]


def test_read_shipped_events_uses_utc_and_preserves_malformed_lines(spark, tmp_path):
    event = {
        "ts": "2024-01-30T00:00:00",
        "host": "h",
        "metrics": {"total_pct": 2},
        "unknown": 1,
    }
    (tmp_path / "events.json").write_text(json.dumps(event) + '\n{"cut')
    events_df = read_shipped_events(spark, str(tmp_path))
    assert collect_sorted_rows(events_df, "ts", "message", "metrics.total_pct") == [
        (None, '{"cut', None),
        (MIDNIGHT, None, 2.0),
    ]

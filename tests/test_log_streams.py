"""Tests for streaming log ingestion and per-log progress reporting. All log lines are synthetic."""

import json

import pytest

from pulseloom.functions.times import SECOND
from pulseloom.jobs.logs import tail_container_logs, log_status
from pulseloom.streaming.monitoring import (
    start_container_log_following,
    start_event_loading,
    start_log_following,
)
from pulseloom.streaming.runner import await_all
from tests.building import T0, make_df, format_iso_timestamp, collect_sorted_rows
from tests.stopping import stopped_before
from tests.test_log_rotation import Log, collect_messages


def test_stream_resumes_from_batch_job_across_restart_and_reports_gaps(
    spark, store, tmp_path
):
    log_dir = tmp_path / "containers"
    container_rows = [("web", "h", "front", "web:1", None)]

    def make_containers_df():
        return make_df(spark, "containers", container_rows)

    def run_stream():
        start_container_log_following(
            str(log_dir), make_containers_df, store, "h"
        ).awaitTermination()

    web_log, truncated_log, fast_rotating_log = (
        Log(log_dir, name, f"{name}\n") for name in ("web", "cut", "hasty")
    )
    tail_container_logs(str(log_dir), make_containers_df(), store, "h")
    initial_status = collect_sorted_rows(log_status(store))

    web_log.append("tail\n").rotate().append("new\nhal")
    truncated_log.append("lost\n").live.write_text("after\n")
    fast_rotating_log.append("lost\n").rotate(n_kept=1).append("kept\n").rotate(
        n_kept=1
    )
    with stopped_before(f"{store.root}/container_logs"):
        run_stream()
    assert collect_sorted_rows(log_status(store)) == initial_status
    run_stream()

    container_rows.append(("cut", "h", "worker", "worker:2", None))
    truncated_log.append("more\n")
    run_stream()
    assert collect_messages(store) == {
        "web": "web tail new",
        "cut": "cut after more",
        "hasty": "hasty kept",
    }
    assert collect_sorted_rows(
        store.table("container_logs").read().filter("image = 'worker:2'"), "message"
    ) == [("more",)]
    assert collect_sorted_rows(
        log_status(store),
        "log_path",
        "n_files",
        "n_lines",
        "bytes_read",
        "bytes_waiting",
        "n_gaps",
    ) == [
        ("cut/cut-json.log", 1, 3, 11, 0, 1),
        ("hasty/hasty-json.log", 2, 2, 5, 0, 1),
        ("web/web-json.log", 2, 3, 13, 3, 0),
    ]


def test_concurrent_streams_write_to_same_table(store, tmp_path):
    (tmp_path / "events").mkdir()
    event = {
        "ts": format_iso_timestamp(T0),
        "host": "c",
        "event_type": "personal_logs",
        "message": "from c",
    }
    (tmp_path / "events" / "1.json").write_text(json.dumps(event))
    for host in "ab":
        Log(tmp_path / host, "job", f"from {host}\n")
    log_queries = [
        start_log_following(str(tmp_path / host), store, host) for host in "ab"
    ]
    await_all(*log_queries, start_event_loading(str(tmp_path / "events"), store))
    assert collect_sorted_rows(store.table("ingest_logs").read(), "message") == [
        (f"from {host}",) for host in "abc"
    ]
    assert collect_sorted_rows(log_status(store), "stored_in", "host", "n_lines") == [
        ("ingest_logs", host, 1) for host in "ab"
    ]


def test_one_failing_stream_stops_the_others(store, tmp_path):
    Log(tmp_path / "here", "job")
    healthy_query, failing_query = (
        start_log_following(str(tmp_path / name), store, "h", SECOND)
        for name in ("here", "absent")
    )
    with pytest.raises(Exception, match="absent"):
        await_all(healthy_query, failing_query)
    assert not healthy_query.isActive

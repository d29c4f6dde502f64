"""Tests for partial write failures in streams and replay of the failed uploads. All uploads are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from pulseloom.cli import main
from pulseloom.functions.times import HOUR
from pulseloom.jobs.ingest import reconcile_files, read_completed_runs
from pulseloom.jobs.points import import_points
from pulseloom.signals import ACM, GYRO, RRI
from pulseloom.sources.inputs import stream_table
from pulseloom.streaming.points import start_point_writes
from pulseloom.streaming.uploads import replay_by_hour, start_ingestion
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    SECOND_NS,
    T0,
    make_arrow_table,
    append_stream_file,
    make_df,
    make_point,
    collect_sorted_rows,
)
from tests.stopping import stopped_after, stopped_before
from tests.test_write_errors import FILES, FROZEN_LAST_HOUR, beats, make_motion_upload


@pytest.fixture
def stream(spark, tmp_path):
    """Return a function that appends uploads to the source and runs the stream until they are processed."""

    def ingest(files, store):
        append_stream_file(tmp_path, "uploads", make_arrow_table("uploads", files))
        start_ingestion(
            stream_table(spark, str(tmp_path), "uploads"), store
        ).awaitTermination()

    return ingest


def test_rejected_writes_are_isolated_and_replay_does_not_overwrite_a_later_hour(
    store, stream
):
    next_hour_upload = make_motion_upload("a next hour", 4, 0) | {
        "received_at": MIDNIGHT + HOUR
    }
    stream([*FILES, next_hour_upload], replace(store, gate=FROZEN_LAST_HOUR))
    assert collect_sorted_rows(store.points(GYRO).read(), "ts_ns", "x_gyro") == [
        (T0, 4),
        (T0 + 1, 1),
    ]
    assert collect_sorted_rows(store.points(RRI).read(), "user_id") == [("u2",)]
    rejected = [(file["file_name"], file["body"], "write_error") for file in FILES[1:6]]
    quarantine = store.table("quarantine")
    assert collect_sorted_rows(quarantine.read(), "file_name", "body", "reason") == [
        *rejected,
        ("h invalid", "{", "open_error"),
    ]

    with stopped_after(f"{store.root}/ledger"):
        replay_by_hour(store)
    replay_by_hour(store)
    assert collect_sorted_rows(store.points(GYRO).read(), "ts_ns", "x_gyro") == [
        (T0 - 1, 3),
        (T0, 4),
        (T0 + 1, 1),
    ]
    assert store.points(RRI).read().count() == 5
    assert collect_sorted_rows(quarantine.read(), "file_name") == [("h invalid",)]
    reconciled = reconcile_files(store, f"{store.root}/archive")
    assert collect_sorted_rows(reconciled.filter("status = 'failed'"), "file_name") == [
        ("h invalid",)
    ]
    assert collect_sorted_rows(read_completed_runs(store).drop("run_at")) == [
        (1, 9, 1, 5, 11, 2, 8, 3),
        (2, 5, 0, 0, 7, 1, 6, 6),
    ]


def test_retried_batch_keeps_only_metrics_from_the_last_attempt(store, stream):
    with stopped_before(f"{store.root}/ledger"):
        stream(
            [make_motion_upload("a", 1, -1, 0)], replace(store, gate=FROZEN_LAST_HOUR)
        )
    assert read_completed_runs(store).isEmpty()
    stream([], store)
    assert collect_sorted_rows(
        read_completed_runs(store), "run_no", "n_files", "n_refused", "n_accepted"
    ) == [(1, 1, 0, 2)]


def test_corrupt_stored_file_does_not_block_the_stream(spark, store, stream):
    existing_points = {
        GYRO: make_point(GYRO, T0 - DAY_NS, 0, 0, 0),
        RRI: make_point(RRI, T0 - SECOND_NS, 1000),
    }
    import_points(
        {
            signal: make_df(spark, signal.table, [row])
            for signal, row in existing_points.items()
        },
        store,
    )
    for file in Path(store.root).rglob("*.parquet"):
        file.write_text("corrupted on purpose")
    stream(
        [
            make_motion_upload("a", 1, 0),
            make_motion_upload("b", 2, -DAY_NS, 0),
            beats("c", "u1", -1),
            beats("d", "u2", 5),
        ],
        store,
    )
    assert collect_sorted_rows(
        store.table("quarantine").read(), "file_name", "reason"
    ) == [(name, "write_error") for name in "bc"]
    for signal, name in ((GYRO, "a"), (RRI, "d")):
        assert collect_sorted_rows(
            store.points(signal).read([MIDNIGHT.date()]), "file_name"
        ) == [(name,)]


def test_cli_replays_uploads_rejected_by_watch_inbox(store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a").write_text(make_motion_upload("a", 1, -1)["body"])
    frozen_period = [
        FROZEN_LAST_HOUR.start.isoformat(),
        FROZEN_LAST_HOUR.end.isoformat(),
    ]
    main(
        [
            "watch-inbox",
            "--inbox",
            str(inbox),
            "--store",
            store.root,
            "--frozen",
            *frozen_period,
        ]
    )
    assert store.points(GYRO).is_empty()
    main(["replay-stream", "--store", store.root])
    assert collect_sorted_rows(store.points(GYRO).read(), "ts_ns") == [(T0 - 1,)]
    assert store.table("quarantine").read().isEmpty()


def test_rejected_write_fails_the_point_stream_without_data_loss(
    spark, store, tmp_path
):
    writes = [
        make_point(ACM, T0 + offset, 0, 0, 0, write_seq=offset) for offset in (-1, 0)
    ]
    append_stream_file(tmp_path, "acm_writes", make_arrow_table("acm_writes", writes))
    stream_df = stream_table(spark, str(tmp_path), "acm_writes")
    with pytest.raises(Exception, match="refuses a write to acm_points"):
        start_point_writes(
            stream_df, replace(store, gate=FROZEN_LAST_HOUR)
        ).awaitTermination()
    assert store.points(ACM).is_empty()
    start_point_writes(stream_df, store).awaitTermination()
    assert store.points(ACM).read().count() == 2

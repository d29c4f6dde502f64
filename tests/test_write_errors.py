"""Test partial write failures, replay of failed writes, and per-run metrics. All uploads are synthetic."""

from dataclasses import replace
from pathlib import Path

import pytest

from pulseloom.functions.times import HOUR
from pulseloom.jobs import refusals
from pulseloom.jobs.ingest import (
    reconcile_files,
    read_completed_runs,
    ingest,
    replay_failed_writes,
)
from pulseloom.jobs.points import import_points
from pulseloom.signals import ACM, GYRO, RRI
from pulseloom.sources.gates import FrozenPeriodValidator
from pulseloom.sources.table import Table
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    SECOND_NS,
    T0,
    body,
    make_df,
    format_iso_timestamp,
    make_point,
    collect_sorted_rows,
    make_upload,
)
from tests.stopping import stopped_after, stopped_before

FROZEN_LAST_HOUR = FrozenPeriodValidator(MIDNIGHT - HOUR, MIDNIGHT)


def make_motion_upload(file_name, x, *offsets_ns, user="u1"):
    return make_upload(
        file_name,
        body(
            GYRO,
            [f"{format_iso_timestamp(T0 + offset)} {x} 0 0" for offset in offsets_ns],
            user,
        ),
    )


def beats(file_name, user, *offsets_s):
    return make_upload(
        file_name,
        body(
            RRI,
            [
                f"{format_iso_timestamp(T0 + offset * SECOND_NS)} 1000"
                for offset in offsets_s
            ],
            user,
        ),
    )


FILES = [
    make_motion_upload("a sound", 1, 0, 1),
    make_motion_upload("b shadowed", 2, -1),
    make_motion_upload("c refused", 3, -1, 0),
    beats("d frozen", "u1", -1, 0),
    beats("e later", "u1", 60, 61),
    beats("f without beats", "u1"),
    beats("g other user", "u2", 5),
    make_upload("h invalid", "{"),
]


def test_rejected_write_units_are_isolated_and_replayed_exactly_once(
    spark, store, tmp_path
):
    output_dirs = {
        "success": str(tmp_path / "success"),
        "failure": str(tmp_path / "failure"),
    }
    quarantine = store.table("quarantine", output_dirs["failure"])
    ingest(
        make_df(spark, "uploads", FILES),
        replace(store, gate=FROZEN_LAST_HOUR),
        **output_dirs,
    )
    assert collect_sorted_rows(store.points(GYRO).read(), "ts_ns", "x_gyro") == [
        (T0, 1),
        (T0 + 1, 1),
    ]
    assert collect_sorted_rows(store.points(RRI).read(), "user_id") == [("u2",)]
    rejected_rows = [
        (file["file_name"], file["body"], "write_error") for file in FILES[1:6]
    ]
    assert collect_sorted_rows(quarantine.read(), "file_name", "body", "reason") == [
        *rejected_rows,
        ("h invalid", "{", "open_error"),
    ]

    with stopped_after(f"{store.root}/ledger"):
        replay_failed_writes(store, **output_dirs)
    replay_failed_writes(store, **output_dirs)
    assert collect_sorted_rows(store.points(GYRO).read(), "ts_ns", "x_gyro") == [
        (T0 - 1, 3),
        (T0, 3),
        (T0 + 1, 1),
    ]
    assert collect_sorted_rows(quarantine.read(), "file_name") == [("h invalid",)]
    assert store.table("ledger").read().count() == len(FILES) + 5
    reconciled_rows = collect_sorted_rows(
        reconcile_files(store, **output_dirs), "file_name", "run_no", "n_stored"
    )
    assert [row[1:] for row in reconciled_rows] == [
        (1, 1),
        (2, 0),
        (2, 2),
        (2, 2),
        (2, 2),
        (2, 0),
        (1, 1),
        (1, 0),
    ]
    assert collect_sorted_rows(read_completed_runs(store).drop("run_at")) == [
        (1, 8, 1, 5, 10, 2, 8, 3),
        (2, 5, 0, 0, 7, 1, 6, 6),
    ]


def test_failed_replay_and_interrupted_run_do_not_duplicate_quarantine_or_metrics_rows(
    spark, store
):
    frozen_store = replace(store, gate=FROZEN_LAST_HOUR)
    uploads_df = make_df(spark, "uploads", FILES[1:2])
    with stopped_before(f"{store.root}/ledger"):
        ingest(uploads_df, frozen_store, [GYRO])
    assert read_completed_runs(store).isEmpty()
    ingest(uploads_df, frozen_store, [GYRO])
    replay_failed_writes(frozen_store)
    assert collect_sorted_rows(store.table("quarantine").read(), "body", "reason") == [
        (FILES[1]["body"], "write_error")
    ]
    assert collect_sorted_rows(
        read_completed_runs(store), "run_no", "n_refused", "n_accepted"
    ) == [(1, 1, 0), (2, 1, 0)]


def test_corrupt_parquet_file_fails_only_uploads_to_its_partition(spark, store):
    import_points(
        {GYRO: make_df(spark, GYRO.table, [make_point(GYRO, T0 - DAY_NS, 0, 0, 0)])},
        store,
    )
    next(Path(store.root).rglob("*.parquet")).write_text("corrupted on purpose")
    unaffected_uploads = [make_motion_upload(f"s{i}", i, 0, i + 1) for i in range(4)]
    ingest(
        make_df(
            spark,
            "uploads",
            [*unaffected_uploads, make_motion_upload("z", 9, -DAY_NS, 0)],
        ),
        store,
        [GYRO],
    )
    assert collect_sorted_rows(
        store.table("quarantine").read(), "file_name", "reason"
    ) == [("z", "write_error")]
    stored_rows = collect_sorted_rows(
        store.points(GYRO).read([MIDNIGHT.date()]), "ts_ns", "x_gyro"
    )
    assert stored_rows == [(T0, 3), *((T0 + i + 1, i) for i in range(4))]


def test_failure_persisting_after_batch_splits_aborts_run_without_quarantining_files(
    spark, store, monkeypatch
):
    original_upsert = Table.upsert

    def failing_upsert(table, df):
        if not df.isEmpty():
            raise OSError("no space left")
        original_upsert(table, df)

    monkeypatch.setattr(Table, "upsert", failing_upsert)
    monkeypatch.setattr(refusals, "MAX_FAILED_WRITES", 2)
    with pytest.raises(OSError, match="no space left"):
        ingest(make_df(spark, "uploads", FILES), store, [GYRO])
    assert store.table("ledger").is_empty() and store.table("quarantine").is_empty()


def test_validator_rejects_entire_batch_of_typed_points(spark, store):
    points_df = make_df(
        spark, ACM.table, [make_point(ACM, T0 + offset, 0, 0, 0) for offset in (-1, 0)]
    )
    with pytest.raises(Exception, match="refuses a write to acm_points"):
        import_points({ACM: points_df}, replace(store, gate=FROZEN_LAST_HOUR))
    assert store.points(ACM).is_empty()

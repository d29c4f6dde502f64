"""Tests that large batches bound task size and avoid redundant work, using lowered limits and synthetic uploads."""

from calendar import monthrange
from collections.abc import Iterator
from dataclasses import replace
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pulseloom import runtime
from pulseloom.functions import sample_lines
from pulseloom.functions.times import HOUR, timestamp_from_ns
from pulseloom.jobs.energy import read_stored_energy, update_energy
from pulseloom.jobs.ingest import ingest
from pulseloom.operators.energy import FIVE_SECONDS, motion_energy
from pulseloom.operators.frames import keep_latest
from pulseloom.operators.sieve import prefiltered_semi_join, split_by_possible_match
from pulseloom.operators.uploads import run_hour, unpack, validate
from pulseloom.signals import ACM, POINT_KEY
from pulseloom.sources.gates import FrozenPeriodValidator
from pulseloom.streaming.uploads import _MotionWriter
from tests.building import (
    MIDNIGHT,
    MS,
    T0,
    body,
    make_df,
    format_iso_timestamp,
    collect_sorted_rows,
    settings,
    make_upload,
    without_broadcasts,
)
from tests.comparing import assert_same_rows, shuffled_stored_columns


@pytest.fixture
def large(spark, monkeypatch) -> Iterator[None]:
    """Treat any batch with more than one row per core as large, and disable broadcast joins."""
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 1)
    with without_broadcasts(spark):
        yield


def make_recording(spark, n_points):
    """Build a DataFrame of 50 Hz points from one device, with a sequential ``id`` column."""
    key_columns = {
        "user_id": F.lit("u1"),
        "device_address": F.lit("a"),
        "ts_ns": T0 + F.col("id") * 20 * MS,
    }
    points_df = spark.range(n_points, numPartitions=1).withColumns(
        key_columns | dict.fromkeys(ACM.fields, F.col("id") % 2.0)
    )
    return points_df.withColumns(
        dict.fromkeys(["ts", "written_at"], timestamp_from_ns("ts_ns"))
    )


def make_motion_upload(file_name, x, sample_indices):
    return make_upload(
        file_name,
        body(
            ACM,
            [
                f"{format_iso_timestamp(T0 + i * 20 * MS)} {x} 0 0 2G"
                for i in sample_indices
            ],
        ),
    )


def test_large_write_keeps_rows_per_task_bounded(spark, store, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 500)
    store.points(ACM).upsert(make_recording(spark, 12_000))
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in Path(store.root).rglob("*.parquet")
    ]
    assert sum(rows_per_file) == 12_000 and max(rows_per_file) < 1000


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-5000, 5000)
    keys_df = spark.range(-5000, 5000, 100)
    bucket_hash = F.xxhash64(F.shiftright("id", 1))
    candidates_df, unmatched_df = split_by_possible_match(df, keys_df, bucket_hash)
    assert 200 <= candidates_df.count() == 10_000 - unmatched_df.count() < 220
    assert collect_sorted_rows(
        prefiltered_semi_join(df, keys_df.union(keys_df), bucket_hash, n_tasks=3)
    ) == collect_sorted_rows(keys_df)


def test_large_ingest_prefers_last_file_and_preserves_other_stored_points(
    spark, store, large
):
    store.write_points(ACM, make_recording(spark, 4))
    ingest(
        make_df(
            spark,
            "uploads",
            [
                make_motion_upload("b", 8, range(5, 10)),
                make_motion_upload("a", 7, [2, *range(2, 7)]),
            ],
        ),
        store,
        [ACM],
    )
    assert [
        x for _, x in collect_sorted_rows(store.points(ACM).read(), "ts_ns", "x_acm")
    ] == [0, 1, *[7] * 4, *[8] * 5]


def test_regular_timestamps_compress_to_under_two_bytes_per_point(spark, store):
    store.points(ACM).upsert(make_recording(spark, 20_000))
    row_groups = [
        pq.read_metadata(file).row_group(0).to_dict()
        for file in Path(store.root).rglob("*.parquet")
    ]
    ts_columns = [
        column
        for group in row_groups
        for column in group["columns"]
        if column["path_in_schema"] in ("ts", "ts_ns")
    ]
    assert sum(column["total_compressed_size"] for column in ts_columns) < 2 * 20_000
    assert collect_sorted_rows(store.points(ACM).read(), "ts_ns") == [
        (T0 + n * 20 * MS,) for n in range(20_000)
    ]


def test_energy_job_does_not_treat_rows_copied_by_large_upsert_as_new(
    spark, store, monkeypatch
):
    monkeypatch.setattr(runtime, "MAX_TASK_ROWS", 1000)
    table = store.points(ACM)
    points_df = make_recording(spark, 12_000)
    table.upsert(points_df)
    update_energy(table, store, resolutions=[FIVE_SECONDS])
    with without_broadcasts(spark):
        table.upsert(
            points_df.filter("id IN (7, 4000)").withColumn("x_acm", F.lit(5.0))
        )
        table.upsert(points_df.filter("id = 7").withColumn("x_acm", F.lit(6.0)))
        assert table.read_since(1).count() == 2
        update_energy(table, store, resolutions=[FIVE_SECONDS])
    assert_same_rows(
        read_stored_energy(store, [FIVE_SECONDS]),
        motion_energy(table.read()).drop("minute_start"),
    )


def test_large_merge_distinct_combines_only_candidate_key_matches(spark, store):
    def keep_max_x(df):
        combined_counts.append(df.count())
        return keep_latest(df, POINT_KEY, ["x_acm"])

    table = store.points(ACM)
    points_df = make_recording(spark, 5000)
    combined_counts = []
    table.upsert(points_df.filter("id < 2").withColumn("x_acm", F.lit(0.5)))
    with without_broadcasts(spark):
        table.merge_distinct(points_df, keep_max_x)
    assert [x for _, x in collect_sorted_rows(table.read(), "ts_ns", "x_acm")] == [
        0.5,
        1,
        *[0, 1] * 2499,
    ]
    assert sum(combined_counts) < 500


def test_validation_fast_path_accepts_exactly_the_common_timestamps(spark, monkeypatch):
    monkeypatch.setattr(
        sample_lines, "starts_with_storable_time", lambda _: F.lit(False)
    )
    expected_by_line = {}
    times_of_day = ("23:59:59", "24:00:00", "00:60:00", "00:00:60")
    for year, month, day, time_of_day in product(
        (1699, 1700, 2024, 2199, 2200), range(14), range(33), times_of_day
    ):
        is_common = (
            1700 <= year < 2200
            and 1 <= month <= 12
            and 1 <= day <= monthrange(2023, month)[1]
        )
        expected_by_line[
            f"{year}-{month:02}-{day:02}T{time_of_day}.5-23:59 1 2 3 2G"
        ] = (is_common and time_of_day == times_of_day[0])
    input_df = make_df(spark, "line string", [(line,) for line in expected_by_line])
    valid_df = input_df.filter(sample_lines.line_is_valid(F.col("line"), ACM))
    assert collect_sorted_rows(valid_df) == [
        (line,) for line, is_common in expected_by_line.items() if is_common
    ]


def test_archive_insert_deduplicates_by_name_without_shuffling_stored_bodies(
    spark, store
):
    archive = store.table("archive")
    archive.insert_new(make_df(spark, "uploads", [make_upload("a", "first")]))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_stored_columns(spark) as shuffled_columns:
        archive.insert_new(
            make_df(
                spark, "uploads", [make_upload("a", "again"), make_upload("b", "new")]
            )
        )
    assert "body" not in shuffled_columns
    assert collect_sorted_rows(archive.read(), "file_name", "body") == [
        ("a", "first"),
        ("b", "new"),
    ]


def test_rejected_batch_write_decodes_files_only_once(spark, store):
    uploads_df = make_df(
        spark,
        "uploads",
        [
            make_motion_upload("a", 1, [0, 1]),
            make_motion_upload("b", 2, [1, 2]),
            make_motion_upload("refused", 3, [-1, 0]),
        ],
    )
    with patch("pulseloom.operators.points.unpack", side_effect=unpack) as unpack_spy:
        ingest(
            uploads_df,
            replace(store, gate=FrozenPeriodValidator(MIDNIGHT - HOUR, MIDNIGHT)),
            [ACM],
        )
    assert [
        x for _, x in collect_sorted_rows(store.points(ACM).read(), "ts_ns", "x_acm")
    ] == [1, 2, 2]
    assert unpack_spy.call_count == 1


def test_rejected_streaming_write_decodes_files_only_once(spark, store):
    uploads_df = make_df(
        spark,
        "uploads",
        [
            make_motion_upload("a", 1, [0, 1]),
            make_motion_upload("b", 2, [1, 2]),
            make_motion_upload("refused", 3, [-1, 0]),
        ],
    )
    files_df = runtime.materialize(
        validate(uploads_df).withColumn("run_at", run_hour())
    )
    writer = _MotionWriter(
        ACM,
        replace(store, gate=FrozenPeriodValidator(MIDNIGHT - HOUR, MIDNIGHT)),
        MIDNIGHT,
        n_samples=6,
    )
    with patch("pulseloom.operators.points.unpack", side_effect=unpack) as unpack_spy:
        assert collect_sorted_rows(writer.write_sound(files_df)) == [("refused",)]
    assert [
        x for _, x in collect_sorted_rows(store.points(ACM).read(), "ts_ns", "x_acm")
    ] == [1, 2, 2]
    assert unpack_spy.call_count == 1

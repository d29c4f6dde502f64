"""Tests for the inbox streaming source. All uploads are synthetic."""

import os
import time

import pytest
from pyspark.sql import functions as F

from pulseloom.functions.times import SECOND
from pulseloom.signals import ACM
from pulseloom.sources.inbox import COMPLETION_MARKER
from pulseloom.sources.inbox_source import ArrivalFolder, InboxReader, stream_inbox
from pulseloom.sources.raw_files import RawFolder
from pulseloom.streaming.runner import start_stream
from pulseloom.streaming.uploads import start_inbox_ingestion
from tests.building import T0, body, format_iso_timestamp, collect_sorted_rows
from tests.stopping import stopped_before


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box%20").mkdir()
    return tmp_path / "in box%20"


def write_inbox_files(inbox, *paths, text="", sealed=()):
    for path in paths:
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_text(text)
    for folder in sealed:
        (inbox / folder / COMPLETION_MARKER).mkdir()


def test_listing_is_distributed_and_restart_skips_sealed_folders(spark, store, inbox):
    def collect_partition_by_path():
        rows = []
        files_df = stream_inbox(spark, str(inbox)).select(
            "path", F.spark_partition_id().alias("task")
        )
        start_stream(
            "names",
            files_df,
            store,
            lambda batch_df, _: rows.extend(collect_sorted_rows(batch_df)),
        ).awaitTermination()
        return dict(rows)

    nested_paths = [f"{hour:02d}/deep/_{hour}" for hour in range(12)]
    root_paths = [f".u:{n}" for n in range(40)]
    write_inbox_files(
        inbox, *nested_paths, *root_paths, sealed=[f"{hour:02d}" for hour in range(11)]
    )
    partition_by_path = collect_partition_by_path()
    assert partition_by_path.keys() == {*nested_paths, *root_paths}
    assert (
        len({partition_by_path[path] for path in nested_paths}) == 12
        and len({partition_by_path[path] for path in root_paths}) > 4
    )

    write_inbox_files(inbox, "11/late", "12/new", sealed=["11"])
    assert collect_partition_by_path().keys() == {
        nested_paths[-1],
        "11/late",
        "12/new",
        *root_paths,
    }
    assert collect_partition_by_path().keys() == {"12/new", *root_paths}


def test_latest_offset_drops_expired_folders(inbox, tmp_path):
    write_inbox_files(inbox, "a/1", "b/2", "c/3", sealed="ab")
    reader = InboxReader(inbox.as_uri())
    start_offset = reader.latestOffset()
    (inbox / "a").rename(tmp_path / "expired")
    end_offset = reader.latestOffset()
    assert (start_offset["sealed"], end_offset["sealed"]) == (["a", "b"], ["b"])
    assert [
        partition.name
        for partition in reader.partitions(start_offset, end_offset)
        if isinstance(partition, ArrivalFolder)
    ] == ["c"]


def test_batch_listing_spreads_flat_folder_across_partitions(spark, inbox):
    write_inbox_files(inbox, *map(str, range(400)))
    partition_sizes = (
        RawFolder(spark, str(inbox))
        .top_level()
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 400
        and max(n for _, n in partition_sizes) < 100
    )


def test_files_are_ingested_exactly_once_across_restart_regardless_of_name_size_or_age(
    store, inbox
):
    write_inbox_files(
        inbox,
        "09/_first",
        text=body(ACM, [f"{format_iso_timestamp(T0)} 1 2 3 2G"]),
        sealed=["09"],
    )
    write_inbox_files(inbox, "empty")
    with stopped_before(f"{store.root}/ledger"):
        start_inbox_ingestion(str(inbox), store).awaitTermination()
    write_inbox_files(inbox, "10/.ancient", "10/empty")
    os.utime(inbox / "10/.ancient", (0, 0))
    for _ in range(2):
        start_inbox_ingestion(str(inbox), store).awaitTermination()
        outcomes = collect_sorted_rows(
            store.table("ledger").read(), "file_name", "reason"
        )
        assert outcomes == [
            (".ancient", "open_error"),
            ("_first", None),
            ("empty", "open_error"),
        ]
    assert collect_sorted_rows(store.points(ACM).read(), "ts_ns", "x_acm") == [(T0, 1)]


def test_running_stream_discovers_new_files(spark, store, inbox):
    seen_paths = set()
    files_df = stream_inbox(spark, str(inbox))
    query = start_stream(
        "names",
        files_df,
        store,
        lambda batch_df, _: seen_paths.update(collect_sorted_rows(batch_df, "path")),
        SECOND / 2,
    )
    try:
        for path in ("a/1", "2"):
            write_inbox_files(inbox, path)
            deadline = time.monotonic() + 120
            while (path,) not in seen_paths:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()

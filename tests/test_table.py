"""Tests for the read and write guarantees of a stored table."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulseloom.sources import marks
from pulseloom.sources.files import Folder
from pulseloom.sources.table import Layout, Table
from pulseloom.sources.versions import BatchPosition
from tests.building import MIDNIGHT, make_df, collect_sorted_rows, without_broadcasts
from tests.comparing import shuffled_stored_columns
from tests.stopping import stopped_before

SCHEMA = "user_id string, ts timestamp, n bigint"
FIRST, SECOND, THIRD = (MIDNIGHT + timedelta(days=days) for days in range(3))


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(spark, SCHEMA, records)


@pytest.fixture
def path(tmp_path: Path) -> str:
    return str(tmp_path / "odd [path] {x}" / "counts")


@pytest.fixture
def open_table(spark, path: str):
    def make_table(period="day", shards=1, key=("user_id", "ts")) -> Table:
        return Table(spark, path, Layout(SCHEMA, "ts", key, period), shards)

    return make_table


def collect_table_rows(table: Table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "user_id", "ts", "n")


def test_new_table_reads_as_empty(open_table):
    table = open_table()
    assert table.is_empty()
    assert (table.read().columns, table.read().count()) == (
        ["user_id", "ts", "n", "day"],
        0,
    )


def test_upsert_replaces_entire_rows_and_preserves_other_partitions(open_table, rows):
    table = open_table()
    table.upsert(rows(("a", FIRST, 1), ("a", SECOND, 2), ("b", SECOND, 3)))
    snapshot = table.read()
    first_day_files = table.read([FIRST.date()]).inputFiles()
    table.upsert(rows(("a", SECOND, None), ("a", THIRD, 4)))
    assert collect_table_rows(table) == [
        ("a", FIRST, 1),
        ("a", SECOND, None),
        ("a", THIRD, 4),
        ("b", SECOND, 3),
    ]
    assert table.read([FIRST.date()]).inputFiles() == first_day_files
    assert collect_sorted_rows(snapshot, "n") == [(1,), (2,), (3,)]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        f"day={SECOND.date()}"
    ]


def test_upserting_new_keys_rewrites_no_files_until_compaction(open_table, rows):
    table = open_table()
    table.upsert(rows(("a", FIRST, 1), ("a", SECOND, 2)))
    table.upsert(rows(("b", FIRST, 3)))
    assert (len(table.read().inputFiles()), table.superseded_folders()) == (3, [])
    table.compact()
    assert (len(table.read().inputFiles()), len(table.superseded_folders())) == (2, 2)
    assert collect_table_rows(table) == [
        ("a", FIRST, 1),
        ("a", SECOND, 2),
        ("b", FIRST, 3),
    ]


def test_upsert_rewrites_one_shard_and_shard_count_persists(open_table, rows):
    open_table(shards=4).upsert(rows(*((f"u{n}", FIRST, n) for n in range(40))))
    table = open_table()
    files_before = set(table.read().inputFiles())
    table.upsert(rows(("u7", FIRST, -1)))
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        4,
        1,
    )
    assert collect_table_rows(table) == sorted(
        (f"u{n}", FIRST, -1 if n == 7 else n) for n in range(40)
    )


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    open_table, rows, path
):
    table = open_table()
    table.upsert(rows(("a", FIRST, 1), ("b", FIRST, 1)))
    with stopped_before(path):
        table.upsert(rows(("a", FIRST, 2)))
    assert collect_table_rows(table) == [("a", FIRST, 1), ("b", FIRST, 1)]
    assert table.superseded_folders() == []
    table.upsert(rows(("a", FIRST, 2)))
    assert collect_table_rows(table) == [("a", FIRST, 2), ("b", FIRST, 1)]


@pytest.mark.parametrize("period", ["day", "month"])
def test_replace_days_can_clear_a_day_and_preserves_other_days(
    open_table, rows, period
):
    table = open_table(period)
    table.append(rows(("a", FIRST, 1), ("a", SECOND, 2), ("a", THIRD, 3)))
    table.replace_days([SECOND.date(), THIRD.date()], rows(("b", SECOND, 9)))
    assert collect_table_rows(table) == [("a", FIRST, 1), ("b", SECOND, 9)]


def test_merge_applies_each_batch_exactly_once(open_table, rows):
    def sum_counts(df):
        return df.groupBy("user_id", "ts").agg(F.sum("n").alias("n"))

    table = open_table()
    for position in (
        BatchPosition("x", 0),
        BatchPosition("x", 0),
        BatchPosition("x", 1),
        BatchPosition("x", 0),
        BatchPosition("y", 0),
    ):
        table.merge(rows(("a", FIRST, 1)), sum_counts, position)
    assert collect_table_rows(table) == [("a", FIRST, 3)]


def test_insert_new_skips_existing_keys_even_with_null_timestamps(open_table, rows):
    table = open_table(key=("user_id",))
    table.insert_new(rows(("a", None, 1), ("b", FIRST, 1)))
    table.insert_new(rows(("a", None, 2), ("b", FIRST, 2), ("c", None, 2)))
    assert collect_table_rows(table) == [
        ("a", None, 1),
        ("b", FIRST, 1),
        ("c", None, 2),
    ]
    assert table.superseded_folders() == []


def test_mismatched_partition_period_is_rejected(open_table, rows):
    open_table("month").append(rows(("a", FIRST, 1)))
    with pytest.raises(ValueError, match="not partitioned by day"):
        open_table("day").upsert(rows(("a", FIRST, 2)))


def test_second_writer_cannot_publish_the_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "ü")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.read_text("1.json") == "ü"


def test_large_upsert_shuffles_only_key_columns_of_existing_rows(spark, path):
    table = Table(
        spark,
        path,
        Layout("user_id string, ts timestamp, note string", "ts", ("user_id", "ts")),
    )
    existing = spark.range(10_000).selectExpr(
        "id", "'a' AS user_id", "timestamp_seconds(id) AS ts", "hex(id) AS note"
    )
    table.upsert(existing)
    with without_broadcasts(spark), shuffled_stored_columns(spark) as shuffled_columns:
        table.upsert(existing.filter("id % 7 = 0").withColumn("note", F.lit("")))
    assert "user_id" in shuffled_columns and "note" not in shuffled_columns
    expected = existing.withColumn("note", F.expr("if(id % 7 = 0, '', note)"))
    assert collect_sorted_rows(table.read(), "ts", "note") == collect_sorted_rows(
        expected, "ts", "note"
    )


def test_large_merge_matches_rows_in_all_file_groups_and_can_be_retried(
    spark, open_table, path, monkeypatch
):
    def sum_counts(df):
        return df.groupBy("user_id", "ts").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(marks, "_TASK_BYTES", 1)
    table = open_table()
    is_in_batch = F.expr("id > 2500 AND id % 3 = 0")
    user = F.when(F.col("id") != 3000, "a")
    ts = F.timestamp_seconds(F.col("id") * 9)
    counts = spark.range(21_000).withColumns(
        {"user_id": user, "ts": ts, "n": F.col("id")}
    )
    table.upsert(counts.filter("id < 19000"))
    with without_broadcasts(spark):
        with stopped_before(path):
            table.merge(counts.filter(is_in_batch), sum_counts)
        table.merge(counts.filter(is_in_batch), sum_counts)
    expected = counts.filter("id < 19000").union(counts.filter(is_in_batch)).drop("id")
    assert collect_table_rows(table) == collect_sorted_rows(
        sum_counts(expected.dropna()).union(expected.filter("user_id IS NULL"))
    )


def test_delete_from_large_table_avoids_shuffle_and_supersedes_affected_partitions(
    spark, open_table, rows
):
    table = open_table()
    table.upsert(
        rows(
            ("a", FIRST, 1),
            ("b", FIRST, 2),
            (None, FIRST, 3),
            ("a", SECOND, 4),
            ("b", THIRD, 5),
        )
    )
    with without_broadcasts(spark), shuffled_stored_columns(spark) as shuffled_columns:
        table.delete(F.col("user_id") == "a")
    assert not shuffled_columns
    assert collect_table_rows(table) == [
        (None, FIRST, 3),
        ("b", FIRST, 2),
        ("b", THIRD, 5),
    ]
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == [f"day={FIRST.date()}", f"day={SECOND.date()}"]

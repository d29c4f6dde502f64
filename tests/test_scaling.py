"""Tests for the physical plan properties that determine whether queries scale to large datasets."""

import re
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom import runtime
from pulseloom.jobs.points import import_points
from pulseloom.plans import energy, outliers, rollups, uploads
from pulseloom.signals import ACM
from pulseloom.sources.inputs import read_points
from pulseloom.sources.points import read_points_near
from pulseloom.sources.store import Store
from tests.building import (
    DAY_NS,
    MIDNIGHT,
    T0,
    make_df,
    make_point,
    collect_sorted_rows,
)
from tests.comparing import get_physical_plan


def get_scan_detail(df: DataFrame, label: str) -> str:
    return " ".join(re.findall(rf"{label}: (.*)", get_physical_plan(df)))


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    return re.findall(
        r"Arguments: (\w+artition.*), ENSURE_REQUIREMENTS", get_physical_plan(df)
    )


def test_energy_shuffles_once_by_user_and_minute(spark, awkward_dir):
    result = energy.energy_5s(spark, str(awkward_dir))
    [shuffle] = get_shuffle_partitionings(result)
    assert "_slice" in shuffle and "user_id" in shuffle
    assert "sensibility" not in get_scan_detail(result, "ReadSchema")


def test_decoding_needs_no_shuffle_and_parses_valid_files_once(spark, awkward_dir):
    result = uploads.decode_acm(spark, str(awkward_dir))
    assert "Exchange" not in get_physical_plan(result)
    assert (
        len(
            [
                line
                for line in get_physical_plan(result).splitlines()
                if "from_json" in line
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    "query", [uploads.duplicate_timestamps, uploads.unique_timestamps]
)
def test_per_file_queries_shuffle_once_before_exploding_samples(
    spark, awkward_dir, query
):
    plan_nodes = get_physical_plan(query(spark, str(awkward_dir))).split("\n\n")[1:]
    [shuffle] = [node for node in plan_nodes if ") Exchange" in node]
    assert "body" in shuffle and "raw_ts_ns" not in shuffle


def test_outlier_filters_are_pushed_down(spark, awkward_dir):
    pushed_filters = get_scan_detail(
        outliers.outlier_summary(spark, str(awkward_dir)), "PushedFilters"
    )
    assert (
        "GreaterThan(rr_ms,2000.0)" in pushed_filters
        and "LessThan(z_acm,-2.0)" in pushed_filters
    )


def test_user_range_scan_prunes_partitions_and_pushes_down_user_filter(
    spark, store, awkward_dir
):
    import_points(read_points(spark, str(awkward_dir), [ACM]), store)
    result = rollups.scan_user_range(
        spark, store.root, now=MIDNIGHT + timedelta(days=1)
    )
    assert "2024-01-01" in get_scan_detail(result, "PartitionFilters")
    assert "EqualTo(user_id,u1)" in get_scan_detail(result, "PushedFilters")


def test_late_point_lookup_reads_one_shard_of_one_partition(spark, tmp_path):
    table = Store(spark, str(tmp_path), shards=4).points(ACM)
    points = [
        make_point(ACM, T0 + day * DAY_NS, 0, 0, 0, user=f"u{n}")
        for day in range(3)
        for n in range(20)
    ]
    table.upsert(make_df(spark, ACM.table, points))
    nearby = read_points_near(table, make_df(spark, ACM.table, points[:1]))
    assert (len(table.read().inputFiles()), len(nearby.inputFiles())) == (12, 1)
    assert ("u0", T0) in collect_sorted_rows(nearby, "user_id", "ts_ns")


@pytest.mark.parametrize(("n_keys", "broadcast"), [(10, True), (100, False)])
def test_keys_are_broadcast_only_below_the_size_threshold(
    spark, monkeypatch, n_keys, broadcast
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 5000)
    keys = spark.range(n_keys).select(F.lpad("id", 100, "0").alias("key"))
    joined = (
        spark.range(10)
        .select(F.hex("id").alias("key"))
        .join(runtime.broadcast_if_small(keys), "key", "left_anti")
    )
    assert ("Broadcast" in get_physical_plan(joined)) == broadcast


def test_scratch_path_is_under_the_checkpoint_dir(spark):
    assert runtime.scratch_path(spark, "x").startswith(
        runtime.get_checkpoint_dir(spark)
    )


def test_checkpoint_dir_must_be_configured_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={runtime.CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=context
    )
    assert runtime.get_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Data skipping tests: a batch's bounds are pushed down to Parquet and never exclude a matching row."""

from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from pulseloom.functions.times import MINUTE, timestamp_from_ns
from pulseloom.signals import ACM, POINT_KEY
from pulseloom.sources.skipping import RangeColumn, compute_pruning_summary
from pulseloom.sources.store import Store
from tests.building import (
    SECOND_NS,
    T0,
    make_df,
    make_point,
    collect_sorted_rows,
    settings,
)

N_USERS, N_POINTS = 10, 432_000
STEP_NS = 2 * SECOND_NS


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Build a table with one day of data for ten users, sampled every two seconds."""
    user = F.concat(F.lit("u"), F.col("id") % N_USERS)
    ts_ns = T0 + F.expr(f"id DIV {N_USERS}") * STEP_NS
    points = spark.range(N_POINTS).withColumns(
        {"user_id": user, "device_address": F.lit("a"), "ts_ns": ts_ns}
    )
    table = Store(spark, str(tmp_path_factory.mktemp("day"))).points(ACM)
    table.upsert(points.withColumn("ts", timestamp_from_ns("ts_ns")))
    return table


def make_batch(spark, *user_steps):
    return make_df(
        spark,
        ACM.table,
        [
            make_point(ACM, T0 + step * STEP_NS, 1, 1, 1, user=f"u{user}")
            for user, step in user_steps
        ],
    )


def count_decoded_rows(df):
    """Return the number of rows the Parquet scan outputs before Spark applies its own filter."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        keys = df.select(*POINT_KEY)
        keys.collect()
        return (
            keys._jdf.queryExecution()
            .executedPlan()
            .collectLeaves()
            .head()
            .longMetric("numOutputRows")
            .value()
        )


def test_lookup_of_two_distant_keys_reads_few_pages(spark, day):
    matched = day.read_matching(make_batch(spark, (0, 100), (9, 43_000)), POINT_KEY)
    assert matched.count() == 2 and count_decoded_rows(matched) < N_POINTS / 50


def test_hourly_batch_with_a_late_point_skips_other_hours(spark, day):
    matched = day.read_matching(
        make_batch(spark, (3, 5), *((n % N_USERS, 41_400 + n) for n in range(1800))),
        POINT_KEY,
    )
    assert 1801 <= matched.count() and count_decoded_rows(matched) < N_POINTS / 8


def test_read_around_a_minute_skips_the_rest_of_the_day(spark, day):
    nearby = day.read_around(make_batch(spark, (4, 30_000)), MINUTE)
    assert nearby.count() == 31 and count_decoded_rows(nearby) < N_POINTS / 50


def test_bloom_filter_excludes_absent_timestamps(day):
    files = [name.removeprefix("file://") for name in day.read().inputFiles()]

    def get_exclusion_rate(ts_ns):
        probe_sql = "SELECT avg(bloom_filter_excludes::INT) FROM parquet_bloom_probe(?, 'ts_ns', ?)"
        return duckdb.execute(probe_sql, [files, ts_ns]).fetchone()[0]

    assert (
        get_exclusion_rate(T0 + STEP_NS) < 1
        and sum(get_exclusion_rate(T0 + STEP_NS + n) for n in range(1, 21)) > 18
    )


@pytest.mark.parametrize(
    ("n_owners", "n_rows"), [(1, 1), (3, 200), (16, 16), (400, 900)]
)
def test_pruning_predicate_covers_input_rows_regardless_of_range_merging(
    spark, n_owners, n_rows
):
    rng = Random(n_owners)
    rows = [
        (f"ü'{rng.randrange(n_owners)}", rng.randint(-(2**63), 2**63 - 1) >> 50)
        for _ in range(n_rows)
    ]
    df = make_df(spark, "owner string, moment bigint", [*rows, (None, 0), ("x", None)])
    summary = compute_pruning_summary(
        df, "owner", axis=RangeColumn("moment", F.expr("nullif(moment DIV 100, 3)"))
    )
    assert collect_sorted_rows(df.filter(summary.condition)) == sorted(rows)
    assert df.filter(compute_pruning_summary(df.limit(0), "owner").condition).isEmpty()

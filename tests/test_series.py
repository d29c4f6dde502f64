"""Tests that operators which partition a skewed series match a single-pass computation."""

from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pulseloom.operators.components import link_to_least
from pulseloom.operators.hot_keys import look_up, with_group_aggregates
from pulseloom.operators.runs import RunRule, find_runs
from pulseloom.operators.series import (
    IS_OWN_ROW,
    SLICE,
    overlapping_slices,
    slice_by_name,
    with_previous,
)
from tests.building import SECOND_NS, make_df, moment, collect_sorted_rows

SERIES_SCHEMA = "key string, ts timestamp, value bigint"
WIDTHS = [timedelta(seconds=seconds) for seconds in (1, 7, 60, 10_000)]


@pytest.fixture(scope="module")
def readings() -> list[tuple]:
    """Generate runs of equal values with time gaps, before and after the Unix epoch."""
    rng, rows = Random(4), []
    for key, n_runs in [("hot", 90), ("rare", 4), ("single", 1)]:
        second = -200
        for _ in range(n_runs):
            value = rng.randint(1, 3)
            for _ in range(rng.choice([1, 1, 1, 2, 3, 20])):
                second += rng.choice([1] * 9 + [30])
                rows.append((key, moment(second * SECOND_NS), value))
    return rows


@pytest.mark.parametrize("width", WIDTHS)
@pytest.mark.parametrize("min_rows", [1, 3])
def test_runs_are_independent_of_slice_width(spark, readings, width, min_rows):
    expected, run_counts = [], Counter()
    for (key, value), rows in groupby(readings, key=lambda row: (row[0], row[2])):
        times = [ts for _, ts, _ in rows]
        run_counts[key] += 1
        if len(times) >= min_rows:
            expected.append(
                (
                    key,
                    times[0],
                    times[-1],
                    len(times),
                    value * len(times),
                    run_counts[key],
                )
            )

    def has_same_value(previous, current):
        return previous["value"] == current["value"]

    rule = RunRule(
        ["key"],
        ["ts"],
        ["ts", "value"],
        has_same_value,
        {"total": (F.sum, "value")},
        min_rows,
        width,
    )
    columns = ["key", "first_ts", "last_ts", "n_rows", "total"] + ["run_no"] * (
        min_rows == 1
    )
    actual = collect_sorted_rows(
        find_runs(make_df(spark, SERIES_SCHEMA, readings), rule), *columns
    )
    assert actual == [run[: len(columns)] for run in expected]


@pytest.mark.parametrize("width", WIDTHS)
def test_previous_row_is_found_across_empty_slices(spark, readings, width):
    expected = [
        (key, ts, *(previous[1:] if previous[0] == key else (None, None)))
        for previous, (key, ts, _) in zip([readings[-1], *readings], readings)
    ]
    lagged = with_previous(
        make_df(spark, SERIES_SCHEMA, readings), ["key"], ["ts"], ["value"], width
    )
    assert (
        collect_sorted_rows(
            lagged.select("key", F.col("ts").alias("own_ts"), "previous.*")
        )
        == expected
    )


def test_only_rows_near_a_boundary_are_replicated_to_adjacent_slices(spark):
    df = make_df(
        spark,
        SERIES_SCHEMA,
        [("k", moment(second * SECOND_NS), second) for second in (0, 1, 7, 8)],
    )
    sliced = overlapping_slices(
        df, timedelta(seconds=2), timedelta(seconds=1), timedelta(seconds=10)
    )
    assert collect_sorted_rows(
        sliced.select("value", F.unix_seconds(SLICE).alias("start"), IS_OWN_ROW)
    ) == [
        (0, -10, False),
        (0, 0, True),
        (1, 0, True),
        (7, 0, True),
        (8, 0, True),
        (8, 10, False),
    ]


def test_name_slices_preserve_order_and_split_a_common_prefix(spark):
    names = [(f"u1_RrInterval_{i:012d}.json",) for i in range(3000)] + [
        ("ü",),
        ("😀",),
        ("￮",),
        ("",),
    ]
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(
            slice_by_name(make_df(spark, "name string", names), "name")
        )
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(names) / 4


def test_every_hot_key_row_gets_group_aggregates_and_lookup_values(spark):
    df = make_df(
        spark,
        "key string, id bigint",
        [("hot" if i else "rare", i) for i in range(500)],
    )
    totals = with_group_aggregates(
        df, ["key"], {"n": (F.sum, F.lit(1)), "least": (F.min, "id")}, ["id"]
    )
    assert Counter(collect_sorted_rows(totals, "key", "n", "least")) == {
        ("hot", 499, 1): 499,
        ("rare", 1, 0): 1,
    }
    joined = look_up(
        df, make_df(spark, "key string, note string", [("hot", "x")]), ["key"], ["id"]
    )
    assert collect_sorted_rows(joined, "id", "note") == [
        (i, "x") for i in range(1, 500)
    ]


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    nodes = list(range(400))
    Random(5).shuffle(nodes)
    chain = nodes[:150]
    star = nodes[150:390]
    cycle = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges_df = make_df(
        spark, "node bigint, parent bigint", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(link_to_least(edges_df)) == sorted(expected)

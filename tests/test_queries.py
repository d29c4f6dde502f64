"""Tests comparing each named query with its reference SQL on typical, edge-case and empty tables."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from pulseloom.plans.catalog import all_queries
from pulseloom.schemas import SCHEMAS
from tests.building import without_broadcasts, write_tables
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = all_queries()

# These global aggregations may use a single partition, as they only merge one partial sum or sketch per task.
ONE_GROUP_REPORTS = {"write_error_sum", "approx_frequent_log_messages"}


@dataclass
class QueryResults:
    kind: str
    data_dir: Path
    by_query: dict[str, Future[tuple[str, pa.Table]]]


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def results(
    request, spark: SparkSession, data_root: Path, awkward_dir: Path, tmp_path_factory
) -> Iterator[QueryResults]:
    """Run the selected queries in a thread pool, since on small tables each spends most of its time waiting.

    Broadcast joins are disabled for the edge-case ("awkward") tables to exercise the plans used on large data.
    """
    empty_dir = write_tables(
        dict.fromkeys(SCHEMAS, ()), tmp_path_factory.mktemp("empty")
    )
    data_dir = {
        "ordinary": data_root / "sf0.01",
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str) -> tuple[str, pa.Table]:
        result_df = QUERIES[name](spark, str(data_dir))
        return get_physical_plan(result_df), result_df.toArrow()

    with without_broadcasts(spark) if request.param == "awkward" else nullcontext():
        pool = ThreadPoolExecutor(6)
        yield QueryResults(
            request.param,
            data_dir,
            {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)},
        )
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_scalable_plan_and_matches_reference_sql(
    results: QueryResults, name: str
):
    plan, actual = results.by_query[name].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert "SinglePartition" not in plan or name in ONE_GROUP_REPORTS
    assert "Broadcast" not in plan or results.kind != "awkward"
    if results.kind != "empty":
        assert actual.num_rows > 0
    if sql := get_reference_sql(QUERIES[name]):
        assert_same_rows(actual, run_sql(sql, results.data_dir))
    elif results.kind == "empty":
        assert actual.num_rows == 0

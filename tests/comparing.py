"""Helpers for comparing a query's result with its reference SQL or with another result."""

import importlib
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pulseloom.schemas import SCHEMAS


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def shuffled_stored_columns(spark: SparkSession) -> Iterator[set[str]]:
    """Capture the columns shuffled by any write or checkpoint in the block whose plan scans Parquet files."""
    shuffled_columns = set()
    df_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def record_shuffles(df: DataFrame) -> DataFrame:
        if "Scan parquet" in (plan := get_physical_plan(df)):
            exchanges = " ".join(
                node for node in plan.split("\n\n")[1:] if ") Exchange" in node
            )
            shuffled_columns.update(re.findall(r"(\w+)#", exchanges))
        return df

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        record_shuffles(writer._df)
        original_parquet(writer, path)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        with patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
        ):
            yield shuffled_columns


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding differences."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} has nulls in other rows"
            pd.testing.assert_series_equal(
                actual_col.to_pandas(),
                expected_col.to_pandas(),
                rtol=1e-9,
                atol=1e-9,
                obj=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _normalize_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = {name: _normalize_column(table[name]) for name in table.column_names}
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.timestamp("us"))
    if pa.types.is_list(column.type):
        return pc.binary_join(column.cast(pa.list_(pa.string())), "\n")
    return column

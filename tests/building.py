"""Helpers for building small test input tables. All data is synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pulseloom.functions.times import EPOCH, epoch_ns
from pulseloom.schemas import SCHEMAS
from pulseloom.signals import Signal

MS = 1_000_000
SECOND_NS = 1000 * MS
DAY_NS = 86_400 * SECOND_NS
MIDNIGHT = datetime(2024, 1, 30, tzinfo=UTC)
T0 = epoch_ns(MIDNIGHT)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map<string,double>": pa.map_(pa.string(), pa.float64()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch("pulseloom.runtime.MAX_BROADCAST_BYTES", -1):
            yield


def moment(ts_ns: int) -> datetime:
    return EPOCH + timedelta(microseconds=ts_ns // 1000)


def format_iso_timestamp(ts_ns: int) -> str:
    return f"{moment(ts_ns):%Y-%m-%dT%H:%M:%S}.{ts_ns % SECOND_NS:09d}"


def make_point(
    signal: Signal,
    ts_ns: int,
    *values: float | None,
    user: str = "u1",
    device: str = "a",
    **overrides,
) -> dict:
    base_row = {
        "user_id": user,
        "device_address": device,
        "ts": moment(ts_ns),
        "ts_ns": ts_ns,
        "written_at": MIDNIGHT,
    }
    return base_row | dict(zip(signal.fields, values, strict=True)) | overrides


def body(signal: Signal, lines: object, user: str = "u1", device: str = "a") -> str:
    return json.dumps(
        {
            "type": signal.upload_type,
            "user": user,
            "device_address": device,
            "data": lines,
        }
    )


def make_upload(file_name: str, text: str, received_at: datetime = MIDNIGHT) -> dict:
    return {"file_name": file_name, "received_at": received_at, "body": text}


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from mappings or tuples. ``schema`` is an input table name or a DDL string."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(tables: Mapping[str, Iterable[Mapping]], output_dir: Path) -> Path:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), output_dir / f"{name}.parquet")
    return output_dir


def append_stream_file(landing_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet file to a streaming source table."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, with timestamps in UTC."""
    selected_df = df.select(*(columns or df.columns))
    records = selected_df.orderBy(*selected_df.columns).toArrow().to_pylist()
    return [tuple(record.values()) for record in records]

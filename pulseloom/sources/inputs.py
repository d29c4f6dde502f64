"""Read the input tables of a data folder in batch or streaming mode.

A data folder holds each table as ``<name>.parquet``, either a file or a folder of files. A store
root can be used instead for the points, shipped events and ingestion log that the jobs write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pulseloom.schemas import SCHEMAS
from pulseloom.signals import SIGNALS, Points, Signal
from pulseloom.sources.files import Folder, escape_glob, create_file_stream_reader
from pulseloom.sources.store import LAYOUTS, Store
from pulseloom.sources.versions import Version

_STORE_TABLE_NAMES = {"ingest_log_lines": "ingest_logs"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    store_df = read_store_table(spark, data_dir, _STORE_TABLE_NAMES.get(name, name))
    if store_df is not None:
        return store_df
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_store_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """Read a table from the store rooted at ``data_dir``, or return None if there is no such table."""
    if name in LAYOUTS and Version.latest(Folder(spark, f"{data_dir}/{name}")):
        return Store(spark, data_dir).table(name).read()
    return None


def read_points(
    spark: SparkSession, data_dir: str, signals: Sequence[Signal] = SIGNALS
) -> Points:
    """Read the table of each signal."""
    return {signal: read_table(spark, data_dir, signal.table) for signal in signals}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing rows and those of files added later."""
    folder = Folder(spark, data_dir)
    entry_name = f"{name}.parquet"
    reader = create_file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # A file stream rejects the path of a single file, but accepts a glob that matches one.
    pattern = f"{{{entry_name}}}" if folder.is_file(entry_name) else entry_name
    return reader.parquet(f"{escape_glob(folder.path)}/{pattern}")


def stream_points(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Points:
    """Return a streaming DataFrame for each signal table."""
    return {
        signal: stream_table(spark, data_dir, signal.table, files_per_batch)
        for signal in SIGNALS
    }

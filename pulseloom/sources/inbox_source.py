"""A Spark streaming source for an inbox: ``spark.readStream.format("inbox")`` streams its file listing.

Spark's built-in file source lists in a single process, and skips empty files and names that start with a dot or an
underscore. Here each arrival folder is a partition listed by one task, and root-level files are sharded by name.

An offset records the arrival folders that were sealed (marked complete) when it was taken. Once a batch is committed,
those are never listed again, and they are dropped from the offset when they expire. An unsealed folder is listed in
every batch, since a file that is moved in can have any modification time. The source therefore delivers each file
at least once, and the ledger deduplicates.
"""

import time
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.sources.files import Folder
from pulseloom.sources.inbox import COMPLETION_MARKER
from pulseloom.sources.raw_files import (
    list_folder_shard,
    get_listing_parallelism,
    list_subfolder_names,
)

_FILE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "n_bytes": pa.int64(),
    }
)
_LISTING_BATCH_SIZE = 10_000


def stream_inbox(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the inbox-relative ``path``, ``modified_at`` and ``n_bytes`` of files that may still be pending."""
    spark.dataSource.register(InboxSource)
    return spark.readStream.format(InboxSource.name()).load(
        Folder(spark, folder).arrow_uri()
    )


class InboxSource(DataSource):
    """The ``inbox`` data source. Its ``path`` option must be a URI that PyArrow can open."""

    @classmethod
    def name(cls) -> str:
        return "inbox"

    def schema(self) -> StructType:
        return from_arrow_schema(_FILE_SCHEMA)

    def streamReader(self, schema: StructType) -> "InboxReader":
        return InboxReader(self.options["path"])


@dataclass
class ArrivalFolder(InputPartition):
    name: str


@dataclass
class RootFilesPartition(InputPartition):
    lane: int


class InboxReader(DataSourceStreamReader):
    def __init__(self, uri: str):
        self._file_system, self._root = FileSystem.from_uri(uri)
        self._sealed: set[str] = set()

    def initialOffset(self) -> dict:
        return {"polled_at": 0, "sealed": []}

    def latestOffset(self) -> dict:
        """Check completion markers before the batch lists any files, so that no file in a sealed folder is missed."""
        folders = list_subfolder_names(self._file_system, self._root)
        unsealed = sorted(folders - self._sealed)
        markers = self._file_system.get_file_info(
            [f"{self._root}/{name}/{COMPLETION_MARKER}" for name in unsealed]
        )
        newly_sealed = {
            name
            for name, marker in zip(unsealed, markers, strict=True)
            if marker.type == FileType.Directory
        }
        self._sealed = self._sealed & folders | newly_sealed
        return {"polled_at": time.time_ns(), "sealed": sorted(self._sealed)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Plan the listing tasks. A batch replayed after a restart also includes folders created in the meantime."""
        folders = sorted(
            list_subfolder_names(self._file_system, self._root) - set(start["sealed"])
        )
        return [
            *map(RootFilesPartition, range(get_listing_parallelism(self._file_system))),
            *map(ArrivalFolder, folders),
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(partition, RootFilesPartition):
            entries = list_folder_shard(self._file_system, self._root, partition.lane)
        else:
            selector = FileSelector(
                f"{self._root}/{partition.name}", allow_not_found=True, recursive=True
            )
            entries = self._file_system.get_file_info(selector)
        for files in batched(
            (entry for entry in entries if entry.type != FileType.Directory),
            _LISTING_BATCH_SIZE,
        ):
            paths = [file.path.removeprefix(f"{self._root}/") for file in files]
            mtimes = [file.mtime for file in files]
            sizes = [file.size for file in files]
            yield pa.record_batch([paths, mtimes, sizes], schema=_FILE_SCHEMA)

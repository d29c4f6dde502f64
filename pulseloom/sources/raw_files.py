"""List and read files inside tasks with PyArrow file systems, where Spark's built-in readers fall short.

The built-in readers list in a single process, hide names that start with a dot or an underscore, skip empty
files, fail on names containing a colon, and can't resume from an offset within a file.
"""

import os
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pulseloom.runtime import get_parallelism
from pulseloom.sources.files import Folder

_ENTRY_SCHEMA = "path string, is_folder boolean, modified_at timestamp, n_bytes long"
_BATCH_BYTES = 16 << 20
_MOUNT_LISTING_TASKS = 8


class RawFolder:
    """Distributed folder listing. Entries have a relative ``path``, ``is_folder``, ``modified_at`` and ``n_bytes``.

    A folder can change at any time, so materialize a listing before using it twice.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.file_system, self.root = Folder(spark, path).in_arrow()

    def top_level(self) -> DataFrame:
        """List the folder's top-level entries."""
        file_system = self.file_system
        root = self.root
        n_shards = get_listing_parallelism(self.file_system)

        def list_entries(shard: dict) -> Iterator[dict]:
            return (
                _to_entry(info, root)
                for info in list_folder_shard(file_system, root, shard["id"])
            )

        return expand_rows(
            self._spark.range(0, n_shards, numPartitions=n_shards),
            list_entries,
            _ENTRY_SCHEMA,
        )

    def files_below(self, folders: DataFrame) -> DataFrame:
        """Recursively list the files in the given subfolders."""
        file_system, root = self.file_system, self.root

        def list_entries(folder: dict) -> Iterator[dict]:
            selector = FileSelector(
                f"{root}/{folder['path']}", allow_not_found=True, recursive=True
            )
            return (
                _to_entry(info, root) for info in file_system.get_file_info(selector)
            )

        return expand_rows(self._spread(folders), list_entries, _ENTRY_SCHEMA).where(
            "NOT is_folder"
        )

    def having_subfolder(self, folders: DataFrame, name: str) -> DataFrame:
        """Return the ``path`` of each folder that contains a subfolder with the given name."""
        file_system, root = self.file_system, self.root

        def keep_if_has_subfolder(folder: dict) -> Iterator[dict]:
            if (
                file_system.get_file_info(f"{root}/{folder['path']}/{name}").type
                == FileType.Directory
            ):
                yield folder

        return expand_rows(self._spread(folders), keep_if_has_subfolder, "path string")

    def _spread(self, entries: DataFrame) -> DataFrame:
        return entries.select("path").repartition(get_parallelism(self._spark), "path")


def get_listing_parallelism(file_system: FileSystem) -> int:
    """Return the number of tasks used to list one folder.

    On a mount, listing names is cheap but each file's size and mtime need a stat call, so those calls are distributed.
    Other file systems return the metadata with the listing, so only subfolders can be listed in parallel.
    """
    return _MOUNT_LISTING_TASKS if isinstance(file_system, LocalFileSystem) else 1


def list_folder_shard(
    file_system: FileSystem, folder: str, shard: int
) -> Iterator[FileInfo]:
    """Yield the folder's top-level entries whose names hash to the given shard."""
    if (n_shards := get_listing_parallelism(file_system)) == 1:
        yield from file_system.get_file_info(FileSelector(folder))
        return
    with os.scandir(folder) as entries:
        shard_paths = (
            entry.path
            for entry in entries
            if zlib.crc32(os.fsencode(entry.name)) % n_shards == shard
        )
        yield from (
            info
            for info in map(file_system.get_file_info, shard_paths)
            if info.type != FileType.NotFound
        )


def list_subfolder_names(file_system: FileSystem, folder: str) -> set[str]:
    """Return the names of a folder's immediate subfolders."""
    if isinstance(file_system, LocalFileSystem):
        with os.scandir(folder) as entries:
            return {entry.name for entry in entries if entry.is_dir()}
    entries = file_system.get_file_info(FileSelector(folder))
    return {entry.base_name for entry in entries if entry.type == FileType.Directory}


def expand_rows(
    df: DataFrame, expand: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map each row, which identifies a file or part of one, to the rows read from it, in size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record in (
            record
            for batch in batches
            for row in batch.to_pylist()
            for record in expand(row)
        ):
            buffer.append(record)
            n_bytes += sum(map(sys.getsizeof, record.values()))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(expand_batches, schema)


def _to_entry(info: FileInfo, root: str) -> dict:
    path = info.path.removeprefix(f"{root}/")
    return {
        "path": path,
        "is_folder": info.type == FileType.Directory,
        "modified_at": info.mtime,
        "n_bytes": info.size,
    }

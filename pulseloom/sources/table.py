"""A Parquet table, partitioned by day or month, with atomic copy-on-write updates.

Overwriting a partition in place loses data if the job fails between deleting the old files and
moving in the new ones. Instead, every write goes to a new directory and is committed by a small
version file that lists the directories of each partition. A failed job therefore leaves the table
unchanged, and a previously read DataFrame stays valid even if Spark has to recompute it.

An update rewrites only the files that contain replaced rows. Files are sorted by key and bounded
in size, so write cost scales with the batch rather than the table. For large batches, only the keys of
unchanged stored rows are shuffled. Concurrent writers are not supported.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pulseloom.functions.times import (
    HOUR,
    bucket_start,
    floor_div,
    is_in_days,
    micros,
    utc_day,
)
from pulseloom.operators.frames import union_all
from pulseloom.operators.sieve import prefiltered_semi_join, split_by_possible_match
from pulseloom.runtime import (
    broadcast_if_small,
    is_within_broadcast_limit,
    materialize,
    get_parallelism,
    estimate_sort_tasks,
    estimate_total_bytes,
)
from pulseloom.sources.files import Folder, decode_uri, escape_glob
from pulseloom.sources.marks import (
    group_files_by_size,
    build_row_bitmaps,
    filter_by_row_bitmaps,
)
from pulseloom.sources.skipping import (
    RangeColumn,
    PruningSummary,
    compute_pruning_summary,
    writer_options,
)
from pulseloom.sources.versions import BatchPosition, Version, newest_in

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_SPAN = timedelta(minutes=10)
_MAX_FILE_ROWS = 2_000_000
# Keys share a bucket if their times differ only in this many low bits: about four seconds in nanoseconds.
_CELL_BITS = 32
_DENSE_WRITER_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}
_ROW_POSITION_COLUMNS = (
    "_metadata.file_path AS _file",
    "_metadata.file_size AS _size",
    "_metadata.row_index AS _row",
)


@dataclass(frozen=True)
class Layout:
    """A table's schema and physical layout.

    dated_by: the timestamp or date column to partition by. If None, all rows go to the null partition.
    key: the columns that identify a row. Files are sorted by them, and shards hash the first one.
    folder_by: additional columns to partition by within each partition.
    dense: whether to delta-encode integers and timestamps and use stronger compression, for long time series.
    """

    schema: str
    dated_by: str | None
    key: tuple[str, ...] = ()
    period: Literal["day", "month"] = "day"
    folder_by: tuple[str, ...] = ()
    dense: bool = False


@dataclass(frozen=True)
class _MatchedFiles:
    """The files containing stored rows that match a batch of ``n_given`` rows.

    Matches are identified by ``keys`` for small batches, and by row bitmaps (``marks``) over file groups for large ones.
    """

    n_given: int
    files: Sequence[str] = ()
    keys: DataFrame | None = None
    marks: DataFrame | None = None
    groups: Sequence[Sequence[str]] = ()


class Table:
    """A versioned Parquet table. ``shards`` hash-partitions each period by key and is fixed by the first write.

    Writes conform to the layout's schema: extra columns are dropped and missing ones are filled with nulls.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout, shards: int = 1):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(layout.schema)
        self.columns = self._schema.names
        self._unwritten = Version(shards if layout.key else 1)

    def is_empty(self) -> bool:
        return not self.current().writes

    def current(self) -> Version:
        """Return the current version, including its number, committed batches and creation time."""
        version = Version.latest(self._folder) or self._unwritten
        if not all(
            partition.startswith(f"{self.layout.period}=")
            for partition in version.writes
        ):
            raise ValueError(
                f"{self._folder.path} is not partitioned by {self.layout.period}; rebuild it elsewhere"
            )
        return version

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table with its ``day`` or ``month`` column, optionally pruned to the partitions of ``days``."""
        version = self.current()
        return self._scan(
            version.paths(
                version.writes if days is None else self._partitions_of(days, version)
            )
        )

    def read_since(self, version_number: int) -> DataFrame:
        """Read the rows added after a version and any rewritten with them, skipping files that only copy older rows."""
        version = self.current()
        return self._scan(
            [
                path
                for path in version.paths(version.writes)
                if newest_in(path) > version_number
            ]
        )

    def read_around(
        self, df: DataFrame, lookahead: timedelta | None = None
    ) -> DataFrame:
        """Read a superset of the stored rows that match ``df`` on partition and first key column.

        With ``lookahead``, only rows from an input row's time up to that much later are guaranteed.
        """
        range_column = (
            None
            if lookahead is None
            else self._axis([self.layout.dated_by], micros(lookahead))
        )
        return self._around(df, range_column)

    def read_matching(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Read a superset of the stored rows that match ``df`` on partition and the given key columns."""
        return self._around(df, self._axis(on))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Return exactly the stored rows whose key is in ``df``. Unmatched rows are never shuffled in full."""
        return self._matched_rows(self._collisions(df, self.current(), self.layout.key))

    def append(self, df: DataFrame, load: BatchPosition | None = None) -> None:
        """Append rows without rewriting existing files. Does nothing if ``load`` is already committed."""
        version = self.current()
        if not version.includes(load):
            self._write(version, df, load=load)

    def insert_new(self, df: DataFrame) -> None:
        """Append rows whose key is not stored yet. Input keys must be unique; only keys are joined to stored data."""
        if not self.is_empty():
            df = materialize(self._conform(df))
            key = list(self.layout.key)
            paths, pruning = self._near(df, self.current(), self._axis(key), key)
            if paths:
                input_keys = broadcast_if_small(df.select(*key), pruning.n_bytes)
                existing_keys = materialize(
                    self._scan(paths)
                    .filter(pruning.condition)
                    .select(*key)
                    .join(input_keys, key, "left_semi")
                )
                df = df.join(broadcast_if_small(existing_keys), key, "left_anti")
        self.append(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, fully replacing any stored row with the same key. Input keys must be unique.

        Only files that contain a matching key are rewritten.
        """
        version = self.current()
        df = materialize(df) if version.writes else df
        self._exchange(version, self._collisions(df, version, self.layout.key), df)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: BatchPosition | None = None,
    ) -> None:
        """Upsert rows, using ``combine`` to reduce each key's stored and new rows to one."""
        self.merge_distinct(combine(df), combine, load)

    def merge_distinct(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        load: BatchPosition | None = None,
    ) -> None:
        """Merge rows with unique keys. For large batches, only rows that may match a stored key are combined."""
        version = self.current()
        if version.includes(load):
            return
        df = materialize(df)
        matches = self._collisions(df, version, self.layout.key)
        if matches.groups:
            stored = self._matched_rows(matches)
            candidates, unmatched = split_by_possible_match(
                df, stored, self._cell(self.layout.key)
            )
            df = self._stack(combine(self._stack(stored, candidates)), unmatched)
        elif matches.files:
            df = combine(self._stack(self._matched_rows(matches), df))
        self._exchange(version, matches, df, load)

    def replace(
        self,
        scope: DataFrame,
        on: Sequence[str],
        df: DataFrame,
        load: BatchPosition | None = None,
    ) -> None:
        """Delete the stored rows that match ``scope`` on the given columns, and insert ``df``.

        ``scope`` must also contain the ``dated_by`` column and the first key column, for partition pruning.
        """
        version = self.current()
        if not version.includes(load):
            self._exchange(version, self._collisions(scope, version, on), df, load)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        """Overwrite the given days with ``df``."""
        version = self.current()
        paths = version.paths(self._partitions_of(days, version))
        self._write(
            version,
            self._stack(self._scan(paths).filter(~is_in_days(self._day(), days)), df),
            paths,
        )

    def overwrite(self, df: DataFrame, load: BatchPosition | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        version = self.current()
        self._write(version, df, version.paths(version.writes), load=load)

    def delete(self, condition: Column) -> None:
        """Delete matching rows so that no active directory contains them, even in a superseded file."""
        version = self.current()
        matching = self._scan(version.paths(version.writes), with_files=True).filter(
            condition
        )
        files = matching.select(self._relative_file(version)).distinct().collect()
        partitions = {"/".join(file.split("/")[1:-1]) for (file,) in files}
        partitions |= {
            partition
            for partition, writes in version.writes.items()
            if "/" in "".join(writes)
        }
        if paths := version.paths(partitions):
            self._keep(version, paths, ~condition.eqNullSafe(True))

    def clear(self) -> None:
        """Truncate the table."""
        version = self.current()
        if version.writes:
            version.following(set(version.paths(version.writes)), (), None).publish(
                self._folder
            )

    def compact(self) -> None:
        """Rewrite partitions fragmented by multiple writes, so that reads open fewer files."""
        version = self.current()
        fragmented = [
            partition
            for partition, writes in version.writes.items()
            if len(writes) > 1 or "/" in writes[0]
        ]
        if paths := version.paths(fragmented):
            self._write(version, self._scan(paths), paths)

    def superseded_folders(self) -> list[str]:
        """List directories the current version no longer references, for a retention policy to expire."""
        version = self.current()
        folders = self._folder.find(f"write=*/{self._partition_glob(version)}")
        return [
            f"{self._folder.path}/{folder}"
            for folder in folders
            if version.supersedes(folder)
        ]

    def _day(self) -> Column:
        if (name := self.layout.dated_by) is None:
            return F.lit(None).cast("date")
        return (
            F.col(name) if self._schema[name].dataType == DateType() else utc_day(name)
        )

    def _partition_columns(self, version: Version) -> dict[str, Column]:
        period = self.layout.period
        columns = {
            period: self._day() if period == "day" else F.trunc(self._day(), "month")
        }
        if version.shards > 1:
            columns["shard"] = F.pmod(F.xxhash64(self.layout.key[0]), version.shards)
        return columns

    def _partition_glob(self, version: Version) -> str:
        return f"{self.layout.period}=*" + ("/shard=*" if version.shards > 1 else "")

    def _relative_file(self, version: Version) -> Column:
        return decode_uri(
            F.substring_index(
                "_file", "/", -3 - self._partition_glob(version).count("/")
            )
        )

    def _partitions_of(self, days: Collection[date], version: Version) -> set[str]:
        period = self.layout.period
        requested = {
            f"{period}={day if period == 'day' else day.replace(day=1)}" for day in days
        }
        return {
            partition
            for partition in version.writes
            if partition.split("/")[0] in requested
        }

    def _axis(self, on: Sequence[str], lookahead: int = 0) -> RangeColumn | None:
        """Choose a column for range pruning: ``dated_by`` if possible, otherwise one like ``ts_ns`` or ``line_no``."""
        dated_by = self.layout.dated_by
        candidates = [
            name
            for name in on
            if self._schema[name].dataType in (LongType(), TimestampType())
        ]
        if not candidates:
            return None
        is_timestamp = (
            dated_by is not None and self._schema[dated_by].dataType == TimestampType()
        )
        time_bucket = (
            floor_div(F.unix_micros(dated_by), micros(HOUR))
            if is_timestamp
            else F.unix_date(self._day())
        )
        return RangeColumn(
            dated_by if dated_by in candidates else candidates[0],
            time_bucket,
            lookahead,
        )

    def _around(self, df: DataFrame, range_column: RangeColumn | None) -> DataFrame:
        paths, pruning = self._near(df, self.current(), range_column)
        return self._scan(paths).filter(pruning.condition)

    def _near(
        self,
        df: DataFrame,
        version: Version,
        range_column: RangeColumn | None,
        size_columns: Sequence[str] = (),
    ) -> tuple[list[str], PruningSummary]:
        """Return the paths that may match ``df``, and a pruning summary with the byte size of ``size_columns``.

        Bounds on the first key column and the range column are pushed down to the scan, which then skips
        unrelated users, hosts or containers, and unrelated hours.
        """
        if not version.writes:
            return [], PruningSummary([], F.lit(True), 0, 0)
        pruning = compute_pruning_summary(
            df,
            self.layout.key[0],
            self._partition_columns(version),
            range_column,
            size_columns,
        )
        paths = version.paths(
            version.writes.keys() & map(_partition_name, pruning.partitions)
        )
        return paths, pruning

    def _collisions(
        self, df: DataFrame, version: Version, on: Sequence[str]
    ) -> _MatchedFiles:
        """Locate the stored rows that match ``df`` on the given columns."""
        if not version.writes:
            return _MatchedFiles(df.count())
        paths, pruning = self._near(df, version, self._axis(on), on)
        if not paths:
            return _MatchedFiles(pruning.n_rows)
        stored = self._scan(paths, with_files=True)
        keys = broadcast_if_small(df.select(*on), pruning.n_bytes)
        if not is_within_broadcast_limit(pruning.n_bytes):
            return self._mark(stored, pruning, keys, version)
        matches = materialize(
            stored.filter(pruning.condition)
            .select(*on, "_file")
            .join(keys, list(on), "left_semi")
        )
        by_file = matches.groupBy("_file").agg(
            estimate_total_bytes(on).alias("n_bytes")
        )
        sizes = dict(by_file.select(self._relative_file(version), "n_bytes").collect())
        return _MatchedFiles(
            pruning.n_rows,
            sorted(sizes),
            broadcast_if_small(matches.select(*on), sum(sizes.values())),
        )

    def _mark(
        self,
        stored: DataFrame,
        pruning: PruningSummary,
        keys: DataFrame,
        version: Version,
    ) -> _MatchedFiles:
        """Build row bitmaps for a large key set. The join uses numeric file IDs, as paths are far longer than keys."""
        file_metadata = stored.filter("_row = 0").select(
            "_file", "_size", self._relative_file(version).alias("_name")
        )
        files = materialize(
            file_metadata.withColumn("_number", F.monotonically_increasing_id())
        )
        with_file_ids = stored.filter(pruning.condition).join(
            F.broadcast(files.select("_file", "_number")), "_file"
        )
        bucket_hash = self._cell(keys.columns)
        n_tasks = estimate_sort_tasks(self.spark, pruning.n_rows)
        positions = prefiltered_semi_join(
            with_file_ids.select(*keys.columns, "_number", "_row"),
            keys,
            bucket_hash,
            n_tasks,
        )
        bitmaps = materialize(
            build_row_bitmaps(positions, "_number").join(F.broadcast(files), "_number")
        )
        sizes = bitmaps.groupBy("_name", "_size").agg(F.sum("_bytes")).collect()
        groups = group_files_by_size(sizes, self.spark.sparkContext.defaultParallelism)
        return _MatchedFiles(
            pruning.n_rows,
            [file for group in groups for file in group],
            marks=bitmaps,
            groups=groups,
        )

    def _cell(self, on: Sequence[str]) -> Column:
        """Return a bucket hash shared by rows that match on the given columns, and usually by rows close in time."""
        typed = {name: F.col(name).cast(self._schema[name].dataType) for name in on}
        hash_inputs = [
            typed[name] for name in on if self._schema[name].dataType == StringType()
        ]
        if (range_column := self._axis(on)) is not None:
            is_long = self._schema[range_column.column].dataType == LongType()
            hash_inputs.append(
                F.shiftright(typed[range_column.column], _CELL_BITS)
                if is_long
                else typed[range_column.column]
            )
        return F.xxhash64(F.lit(0), *hash_inputs)

    def _picked(self, matches: _MatchedFiles, marked: bool) -> Iterator[DataFrame]:
        for group in matches.groups:
            bitmaps = matches.marks.filter(F.col("_name").isin(group)).select(
                "_file", "_block", "_masks"
            )
            yield self._conform(
                filter_by_row_bitmaps(
                    self._scan(group, with_files=True), bitmaps, marked
                )
            )

    def _matched_rows(self, matches: _MatchedFiles) -> DataFrame:
        if matches.groups:
            return union_all(map(materialize, self._picked(matches, marked=True)))
        stored = self._scan(matches.files)
        return self._conform(
            stored.join(matches.keys, matches.keys.columns, "left_semi")
            if matches.files
            else stored
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        input_columns = set(df.columns)
        missing_columns = {
            c.name: F.lit(None).cast(c.dataType)
            for c in self._schema
            if c.name not in input_columns
        }
        return df.withColumns(missing_columns).select(*self._schema.names)

    def _stack(self, stored: DataFrame, df: DataFrame) -> DataFrame:
        return self._conform(stored).union(self._conform(df))

    def _scan(self, paths: Sequence[str], with_files: bool = False) -> DataFrame:
        root, schema = self._folder.path, self._schema
        if self.layout.period not in schema.names:
            schema = StructType([*schema, StructField(self.layout.period, DateType())])
        if paths:
            reader = self.spark.read.schema(schema).option("basePath", root)
            df = reader.parquet(*(escape_glob(f"{root}/{path}") for path in paths))
        else:
            nulls = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
            )
            df = self.spark.range(1).limit(0).selectExpr(*nulls)
        position_columns = _ROW_POSITION_COLUMNS if paths else ["'' AS _file"]
        return df.selectExpr(*schema.names, *(position_columns if with_files else []))

    def _exchange(
        self,
        version: Version,
        matches: _MatchedFiles,
        df: DataFrame,
        load: BatchPosition | None = None,
    ) -> None:
        """Rewrite the matched files without their matched rows, and insert ``df``. Sibling files are untouched.

        Remaining rows are repartitioned together with a small batch. For a large batch, they are only copied.
        """
        files = matches.files
        if files and not matches.groups:
            df = self._stack(
                self._scan(files).join(matches.keys, matches.keys.columns, "left_anti"),
                df,
            )
        unmatched_by_group = zip(
            matches.groups, self._picked(matches, marked=False), strict=True
        )
        copies = [
            folder
            for group, unmatched in unmatched_by_group
            for folder in self._store(version, unmatched, copy_of=group)
        ]
        whole_folders = {file.rpartition("/")[0] for file in files} & set(
            version.paths(version.writes)
        )
        siblings = {
            file
            for folder in whole_folders
            for file in self._folder.find(f"{folder}/*.parquet")
        } - set(files)
        self._write(
            version,
            df,
            [*whole_folders, *files],
            [*sorted(siblings), *copies],
            load,
            matches.n_given,
        )

    def _keep(self, version: Version, paths: Sequence[str], condition: Column) -> None:
        """Rewrite ``paths``, keeping only matching rows. Small inputs are repartitioned; large ones are only copied."""
        first_rows = self._scan(paths, with_files=True).filter("_row = 0")
        files = first_rows.select(
            self._relative_file(version), "_size", F.lit(0)
        ).collect()
        if is_within_broadcast_limit(sum(file["_size"] for file in files)):
            self._write(version, self._scan(paths).filter(condition), paths)
            return
        groups = group_files_by_size(files, self.spark.sparkContext.defaultParallelism)
        copies = [
            folder
            for group in groups
            for folder in self._store(version, self._scan(group).filter(condition))
        ]
        version.following(set(paths), copies, None).publish(self._folder)

    def _arrange(
        self, df: DataFrame, levels: Sequence[str], n_replaced: int, n_rows: int
    ) -> DataFrame:
        """Repartition rows so that small partitions get few files and hot partitions get many tasks.

        Range partitioning by key also lets single-user reads skip files. Rows without a key may all be
        identical, and only adaptive rebalancing can split those. Spark would coalesce many small files into
        one task, so the task count is fixed when a write replaces at least that many paths. Large batches get
        enough tasks to sort in memory.
        """
        if self.layout.key:
            sort_columns = list(dict.fromkeys([*levels, *self.layout.key]))
            parallelism = get_parallelism(self.spark)
            n_tasks = max(
                estimate_sort_tasks(self.spark, n_rows),
                parallelism if n_replaced >= parallelism else 0,
            )
            fixed_tasks = [n_tasks] if n_tasks else []
            return df.repartitionByRange(
                *fixed_tasks, *sort_columns
            ).sortWithinPartitions(*sort_columns)
        bucketed = df.withColumn(
            "_span", bucket_start(self.layout.dated_by, _FILE_SPAN)
        )
        return bucketed.hint("rebalance", *levels, "_span").drop("_span")

    def _write(
        self,
        version: Version,
        df: DataFrame,
        removed_paths: Collection[str] = (),
        retained_paths: Collection[str] = (),
        load: BatchPosition | None = None,
        n_rows: int = 0,
    ) -> None:
        written_paths = self._store(version, df, len(removed_paths), n_rows)
        version.following(
            set(removed_paths), [*retained_paths, *written_paths], load
        ).publish(self._folder)

    def _store(
        self,
        version: Version,
        df: DataFrame,
        n_replaced: int | None = None,
        n_rows: int = 0,
        copy_of: Collection[str] = (),
    ) -> list[str]:
        """Write rows to new directories and return their paths. Rows are not shuffled if ``n_replaced`` is None."""
        write_dir = version.new_write(copy_of)
        partition_columns = self._partition_columns(version)
        levels = [*partition_columns, *self.layout.folder_by]
        df = self._conform(df).withColumns(partition_columns)
        if n_replaced is None:
            output = df.sortWithinPartitions(
                *dict.fromkeys([*levels, *self.layout.key])
            )
        else:
            output = self._arrange(df, levels, n_replaced, n_rows)
        options = writer_options(self.layout.key) | (
            _DENSE_WRITER_OPTIONS if self.layout.dense else {}
        )
        writer = output.write.options(maxRecordsPerFile=_MAX_FILE_ROWS, **options)
        writer.partitionBy(*levels).parquet(f"{self._folder.path}/{write_dir}")
        return self._folder.find(f"{write_dir}/{self._partition_glob(version)}")


def _partition_name(levels: dict[str, str | None]) -> str:
    return "/".join(
        f"{name}={value or _NULL_PARTITION}" for name, value in levels.items()
    )

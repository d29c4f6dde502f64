"""Withdraw participants from the study: export all their rows, then delete them from the store."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.operators.frames import union_all
from pulseloom.operators.uploads import upload_owner
from pulseloom.runtime import run_concurrently, materialize
from pulseloom.sources.store import LAYOUTS, Store
from pulseloom.sources.table import Layout, Table

# The ledger holds only file names. It is retained so that withdrawn uploads are never re-ingested.
PERSONAL_DATA_TABLES = [
    name
    for name, layout in LAYOUTS.items()
    if "user_id" in layout.schema or "body" in layout.schema
]


def withdraw_users(
    store: Store, user_ids: Collection[str], export_path: str
) -> list[str]:
    """Export the users' rows, delete them from every table in the store, and return the folders to purge.

    This includes uploads in every success and failure location that ingestion has written to.
    Deletion starts only after the export completes, and previously exported rows are skipped, so an
    interrupted job can safely be retried. The library never deletes files: the returned folders are no
    longer part of any table, but still contain the old rows until a retention tool purges them.
    """
    tables_by_name = _find_personal_data_tables(store)

    def is_withdrawn_user(name: str) -> Column:
        return _owner_user_id(name).isin(list(user_ids))

    def export_rows(name: str) -> None:
        target = get_export_table(store.spark, export_path, name)
        columns = store.table(name).columns
        user_rows = (
            union_all(table.read() for table in tables_by_name[name])
            .filter(is_withdrawn_user(name))
            .select(*columns)
        )
        new_rows = materialize(user_rows.exceptAll(target.read().select(*columns)))
        if not new_rows.isEmpty():
            target.append(
                new_rows.withColumn(
                    "participant",
                    F.concat(F.lit("id-"), F.url_encode(_owner_user_id(name))),
                )
            )

    run_concurrently(store.spark, tables_by_name, export_rows)
    name_by_table = {
        table: name for name, tables in tables_by_name.items() for table in tables
    }
    run_concurrently(
        store.spark,
        name_by_table,
        lambda table: table.delete(is_withdrawn_user(name_by_table[table])),
    )
    return [folder for table in name_by_table for folder in table.superseded_folders()]


def get_export_table(spark: SparkSession, export_path: str, name: str) -> Table:
    """Return the export table for ``name``, partitioned so that each ``participant`` has separate folders and files."""
    layout = LAYOUTS[name]
    export_layout = Layout(
        f"{layout.schema}, participant string",
        layout.dated_by,
        layout.key,
        "month",
        ("participant",),
    )
    return Table(spark, f"{export_path}/{name}", export_layout)


def describe_withdrawal(store: Store, export_path: str) -> DataFrame:
    """Count the rows in the store and in the export, per table and user."""
    tables_by_name = _find_personal_data_tables(store)

    def read_row_owners(name: str) -> DataFrame:
        sources = dict.fromkeys(tables_by_name.get(name, []), True) | {
            get_export_table(store.spark, export_path, name): False
        }
        labels = [F.lit(name).alias("dataset"), _owner_user_id(name).alias("user_id")]
        return union_all(
            table.read().select(*labels, F.lit(in_store).alias("kept"))
            for table, in_store in sources.items()
        )

    row_owners = union_all(
        run_concurrently(store.spark, PERSONAL_DATA_TABLES, read_row_owners).values()
    )
    counts = F.count_if("kept").alias("n_kept"), F.count_if(~F.col("kept")).alias(
        "n_exported"
    )
    return row_owners.groupBy("dataset", "user_id").agg(*counts)


def _find_personal_data_tables(store: Store) -> dict[str, list[Table]]:
    return {
        name: tables
        for name, tables in run_concurrently(
            store.spark, PERSONAL_DATA_TABLES, store.everywhere
        ).items()
        if tables
    }


def _owner_user_id(name: str) -> Column:
    return F.col("user_id") if "user_id" in LAYOUTS[name].schema else upload_owner()

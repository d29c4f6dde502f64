"""Publish reports whose panels preserve row order, such as the outlier dashboard.

Each publish writes a new version folder, then a small pointer file that marks it as current.
Readers therefore always see a consistent snapshot, with all panels from the same version.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseloom.operators.frames import union_all
from pulseloom.operators.series import sum_before
from pulseloom.runtime import run_concurrently
from pulseloom.sources.files import Folder, escape_glob


def publish_report(
    spark: SparkSession, panels: Mapping[str, DataFrame], folder: str
) -> None:
    """Publish sorted panels as the report's current version. Each panel's row order follows its file name order."""
    report = Folder(spark, folder)
    version = f"edition-{uuid.uuid4().hex[:12]}"
    run_concurrently(
        spark,
        panels,
        lambda name: panels[name].write.parquet(f"{report.path}/{version}/{name}"),
    )
    version_no = (
        max(
            (
                int(pointer.removeprefix("current-"))
                for pointer in _list_version_pointers(report)
            ),
            default=0,
        )
        + 1
    )
    report.publish_text(f"current-{version_no:06d}", version)


def get_current_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest report version, which has one plain Parquet subfolder per panel."""
    report = Folder(spark, folder)
    if not (pointers := _list_version_pointers(report)):
        raise FileNotFoundError(f"no report has been published in {folder}")
    return f"{report.path}/{report.read_text(pointers[-1])}"


def read_report(spark: SparkSession, folder: str, panels: Sequence[str]) -> DataFrame:
    """Read the current report version, adding ``panel`` and a 1-based ``row_no`` within each panel."""
    version_path = escape_glob(get_current_version_path(spark, folder))
    file_key = ["panel", "file_name"]
    df = union_all(
        spark.read.parquet(f"{version_path}/{name}").select(
            F.lit(name).alias("panel"),
            "_metadata.file_name",
            F.col("_metadata.row_index").alias("row_no"),
            "*",
        )
        for name in panels
    )
    row_offset = sum_before(
        "count", Window.partitionBy("panel").orderBy("file_name")
    ).alias("n_before")
    with_offsets = df.join(
        df.groupBy(*file_key).count().select(*file_key, row_offset), file_key
    )
    return with_offsets.withColumn("row_no", F.expr("n_before + row_no + 1")).drop(
        "file_name", "n_before"
    )


def _list_version_pointers(report: Folder) -> list[str]:
    return report.find(f"current-{'[0-9]' * 6}")

"""Reports and alerts on out-of-range readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseloom.jobs.reports import publish_report, read_report
from pulseloom.operators import outliers
from pulseloom.plans import AS_OF
from pulseloom.runtime import scratch_path
from pulseloom.signals import ACM, RRI
from pulseloom.sources.inputs import read_points, stream_points
from pulseloom.sources.store import Store
from pulseloom.streaming.points import start_outlier_alerts


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per out-of-range reading."""
    return outliers.list_outliers(read_points(spark, data_dir))


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time RR interval and accelerometer outlier counts per user, sorted by user ID descending."""
    counts = outliers.count_by_user(read_points(spark, data_dir, [RRI, ACM]))
    return counts.withColumnRenamed("rr_ms_outliers", "rri_outliers").orderBy(
        F.desc("user_id")
    )


def outliers_by_day(
    spark: SparkSession,
    data_dir: str,
    start: datetime | None = None,
    end: datetime = AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Return zero-filled daily outlier counts per user and field. The range defaults to six months."""
    return outliers.daily_series(
        read_points(spark, data_dir), start or outliers.report_start(end), end, user_id
    )


def publish_outlier_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    start: datetime | None = None,
    end: datetime = AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Write the outlier dashboard's four panels in order, overwriting any report in `folder`, and return their rows."""
    folder = folder or scratch_path(spark, "report")
    panels = outliers.dashboard_panels(
        read_points(spark, data_dir), start or outliers.report_start(end), end, user_id
    )
    publish_report(spark, panels, folder)
    return read_report(spark, folder, list(panels))


def signal_quality_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point, null and outlier counts and the outlier rate per device and field."""
    return outliers.quality_by_device(read_points(spark, data_dir))


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, min_bad_points: int = outliers.ALERT_BAD_POINTS
) -> DataFrame:
    """Generate outlier alerts from all three signal streams and return the stored alerts."""
    store = Store.scratch(spark)
    start_outlier_alerts(
        stream_points(spark, data_dir), store, min_bad_points=min_bad_points
    ).awaitTermination()
    return store.table("outlier_alerts").read().drop("day")

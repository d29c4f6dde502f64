"""Reports on sensor usage, sharing and faults."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators import sensors
from pulseloom.signals import ACM, GYRO
from pulseloom.sources.inputs import read_points, read_table


def wear_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = sensors.SESSION_GAP
) -> DataFrame:
    """Return each user's recording sessions with point counts per signal."""
    return sensors.find_wear_sessions(read_points(spark, data_dir), gap)


def align_motion_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a six-axis series with an as-of join from accelerometer samples to gyroscope readings."""
    return sensors.align_motion(
        read_table(spark, data_dir, ACM.table), read_table(spark, data_dir, GYRO.table)
    )


def stuck_sensor_runs(
    spark: SparkSession, data_dir: str, min_points: int = sensors.MIN_STUCK_POINTS
) -> DataFrame:
    """Find runs of consecutive identical accelerometer readings."""
    return sensors.find_stuck_runs(read_table(spark, data_dir, ACM.table), min_points)


def device_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user assignment history of each sensor."""
    return sensors.find_assignments(read_points(spark, data_dir))


def device_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by shared sensors, to identify who a faulty sensor pool may have affected."""
    return sensors.find_sharing_groups(read_points(spark, data_dir))

"""Heart rate, heart rate variability and heartbeat models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pulseloom.jobs.energy import read_or_compute_energy
from pulseloom.operators import heart, heart_models
from pulseloom.operators.beat_sessions import describe_sessions
from pulseloom.operators.personal_limits import personal_limits
from pulseloom.operators.spectrum import band_powers
from pulseloom.signals import RRI
from pulseloom.sources.inputs import read_table, stream_table
from pulseloom.sources.store import Store
from pulseloom.streaming.points import start_beat_sessions

TRAIN_BEFORE = datetime(2024, 1, 1, tzinfo=UTC)


def heart_rate_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute heart rate, SDNN and RMSSD per user and five-minute window."""
    return heart.variability(read_table(spark, data_dir, RRI.table))


def heart_rate_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low- and high-frequency HRV power per sensor and five-minute window to track autonomic activity."""
    return band_powers(read_table(spark, data_dir, RRI.table))


def rri_interpolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RR interval series with out-of-range and missing values linearly interpolated."""
    return heart.interpolate_beats(read_table(spark, data_dir, RRI.table))


def energy_with_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join motion energy with heart rate per user and five-second bucket."""
    return heart.add_heart_rate(
        read_or_compute_energy(spark, data_dir), read_table(spark, data_dir, RRI.table)
    )


def heart_rate_model(
    spark: SparkSession, data_dir: str, margin: float = heart_models.HIGH_RATE_MARGIN
) -> DataFrame:
    """Regress each user's heart rate on log motion energy and count the residuals above `margin`."""
    return heart_models.fit_rate_to_movement(
        energy_with_heart_rate(spark, data_dir), margin
    )


def next_beat_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict each held-out RR interval from the previous three to help detect anomalous beats."""
    return heart_models.predict_next_beats(
        read_table(spark, data_dir, RRI.table), train_before
    )


def personal_rr_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's plausible RR interval range by iterative sigma clipping."""
    return personal_limits(read_table(spark, data_dir, RRI.table))


def stream_rri_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the RR interval stream on signal gaps and return the stored sessions."""
    store = Store.scratch(spark)
    start_beat_sessions(
        stream_table(spark, data_dir, RRI.table), store
    ).awaitTermination()
    return describe_sessions(store.table("rri_sessions").read())

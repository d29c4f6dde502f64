"""A copy of the accelerometer points, bucketed and sorted to match the motion energy window.

Computing energy shuffles and sorts every point, which is redundant on repeated runs over the same data, such as when
tuning gaps and thresholds. This module writes the minute slices once as a bucketed, sorted Spark table whose scans
need no exchange. Bucketing by user and minute avoids skew by spreading a user's long history across all buckets.
"""

import json
import uuid
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseloom.operators.energy import (
    MAX_SAMPLE_GAP,
    SAMPLE_ORDER,
    Resolution,
    compute_energy_from_slices,
    slice_by_minute,
)
from pulseloom.operators.series import IS_OWN_ROW, SLICE
from pulseloom.runtime import get_parallelism
from pulseloom.signals import ACM
from pulseloom.sources.files import Folder

_POINTS_PER_BUCKET = 4_000_000
_BUCKET_KEY = (SLICE, "user_id")

# Spark stores the bucket spec in its catalog, which may not outlive the session, so it is also saved with the data.
_METADATA_FILE = "_buckets.json"

# Spark's default limit.
_MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedMinutes:
    """A bucketed table of minute slices, each overlapping the previous minute by ``look_back``."""

    slices: DataFrame
    look_back: timedelta

    @classmethod
    def write(
        cls,
        acm: DataFrame,
        path: str,
        table_name: str | None = None,
        look_back: timedelta = MAX_SAMPLE_GAP,
    ) -> "BucketedMinutes":
        """Write the points to a new directory, one file per bucket, and register the table in the session catalog."""
        spark = acm.sparkSession
        key = _BUCKET_KEY
        table_name = table_name or _generate_table_name()
        n_buckets = min(
            max(get_parallelism(spark), acm.count() // _POINTS_PER_BUCKET), _MAX_BUCKETS
        )
        slices = slice_by_minute(acm, look_back).select(
            *key, IS_OWN_ROW, *SAMPLE_ORDER, *ACM.fields
        )
        writer = (
            slices.repartition(n_buckets, *key)
            .write.bucketBy(n_buckets, *key)
            .sortBy(*key, *SAMPLE_ORDER)
        )
        writer.saveAsTable(table_name, "parquet", path=Folder(spark, path).qualified())
        metadata = {
            "columns": slices.dtypes,
            "n_buckets": n_buckets,
            "look_back_s": look_back.total_seconds(),
        }
        Folder(spark, path).publish_text(_METADATA_FILE, json.dumps(metadata))
        return cls(spark.table(table_name), look_back)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BucketedMinutes":
        """Load slices written by any session, restoring the bucket spec from the metadata file."""
        folder = Folder(spark, path)
        table_name = _generate_table_name()
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        spark.sql(
            f"CREATE TABLE {table_name} ({', '.join(map(' '.join, metadata['columns']))}) USING parquet "
            f"CLUSTERED BY ({', '.join(_BUCKET_KEY)}) SORTED BY ({', '.join([*_BUCKET_KEY, *SAMPLE_ORDER])}) "
            f"INTO {metadata['n_buckets']} BUCKETS LOCATION :path",
            {"path": folder.qualified()},
        )
        return cls(spark.table(table_name), timedelta(seconds=metadata["look_back_s"]))

    def energy(
        self, *resolutions: Resolution, max_gap: timedelta = MAX_SAMPLE_GAP
    ) -> DataFrame:
        """Compute motion energy without a shuffle."""
        if max_gap > self.look_back:
            raise ValueError(f"these slices only reach back {self.look_back}")
        return compute_energy_from_slices(self.slices, resolutions, max_gap)


def _generate_table_name() -> str:
    return f"acm_minutes_{uuid.uuid4().hex}"

"""Read a subset of a signal's points from a stored table or a DataFrame."""

from datetime import timedelta

from pyspark.sql import DataFrame

from pulseloom.functions.times import utc_day
from pulseloom.operators.points import filter_by_days
from pulseloom.sources.table import Table

PointSource = Table | DataFrame


def read_points_near(
    source: PointSource, keys_df: DataFrame, lookahead: timedelta | None = None
) -> DataFrame:
    """Return a superset of the points whose user and day match a ``(user_id, ts)`` row in ``keys_df``.

    The scan is pruned to those days and, for a stored table, to those users' shards. That matters once
    there are so many users that nearly every day has a late upload. With a ``lookahead``, only the
    points from each key's ``ts`` to ``ts + lookahead`` are guaranteed to be included.
    """
    if isinstance(source, Table):
        return source.read_around(keys_df, lookahead)
    return filter_by_days(
        source, [day for (day,) in keys_df.select(utc_day("ts")).distinct().collect()]
    )

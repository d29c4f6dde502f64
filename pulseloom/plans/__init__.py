"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A query only connects inputs to operators, jobs or streams. Queries that write use a new store in
the cluster's shared directory, return the stored data, and leave the data directory unchanged.

Each module has a companion ``<module>_sql`` with reference implementations in plain DuckDB SQL,
which are not designed to scale. The tests compare the results of the two.
"""

from datetime import UTC, datetime

# The default reference time that reports look back from. It is fixed so that
# their results are reproducible.
AS_OF = datetime(2024, 1, 31, 12, tzinfo=UTC)

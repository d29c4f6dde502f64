"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is roughly logarithmic in path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.hot_keys import attach, with_group_aggregates
from pulseloom.runtime import materialize


def link_to_least(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``(node, parent)``, with parent < node, to point to each component's minimum node.

    Returns exactly one row for every node except the minimum of each component.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "least")
    )
    edges_with_min = attach(
        edges, min_neighbours, ["parent"], spread_by=["node"], how="left"
    )
    return edges_with_min.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], {"least": (F.min, "parent")}, spread_by=["parent"]
    )
    relinked_node = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges_with_min.select(
        relinked_node.alias("node"), F.col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    nodes = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "node"))
    degrees = nodes.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or(F.col("end") == 0).alias("has_parent")
    )
    return degrees.filter("has_parent AND degree > 1").isEmpty()

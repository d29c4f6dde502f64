"""Compute connected components over 64-bit node ids, first within each task and then across the cluster."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.components import link_to_least
from pulseloom.runtime import materialize_compact

LINK = "node long, parent long"
_LINKS_PER_PART = 1 << 20


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its component's smallest node (``parent``), omitting the smallest node itself.

    Links are undirected and may contain duplicates. Size-bounded partitions are contracted locally first, which
    saves most iterations of the distributed algorithm, or all of them if the links fit in one partition.
    """

    def contract_partition(partition: pa.Table) -> pa.Table:
        return to_link_table(
            contract_to_stars(
                np.stack([partition["node"].to_numpy(), partition["parent"].to_numpy()])
            )
        )

    links = materialize_compact(links)
    n_partitions = links.count() // _LINKS_PER_PART + 1
    contracted = links.groupBy(F.pmod(F.xxhash64("node"), n_partitions)).applyInArrow(
        contract_partition, LINK
    )
    return (
        materialize_compact(contracted)
        if n_partitions == 1
        else link_to_least(contracted)
    )


def contract_to_stars(links: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) array of links to one link from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(links, return_inverse=True)
    roots = nodes[
        merge_component_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    ]
    return np.stack([nodes, roots])[:, nodes != roots]


def merge_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each ``left``/``right`` pair and return updated ``roots``: the smallest index in each node's component."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def to_link_table(links: np.ndarray) -> pa.Table:
    """Convert a (2, n) array of link endpoints to an Arrow table with the ``LINK`` schema."""
    return pa.table(list(links), ["node", "parent"])

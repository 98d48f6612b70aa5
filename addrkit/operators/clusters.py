"""Clusters of address hashes that denote the same place.

Two hashes are linked when they occur on rows with the same normalized address;
clusters are the connected components of these links, labelled by their smallest
hash. The graph is kept bipartite (hash - address) rather than expanded into
hash - hash pairs, so an address shared by many hashes costs one edge per hash, not
one per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.operators import components
from addrkit.session import saved, temporary_tables


def connected_components(edges: DataFrame, node: str, group_cols: Sequence[str]) -> DataFrame:
    """Component label (smallest node id) of every node of a bipartite edge list.

    ``edges`` links ``node`` values to groups identified by ``group_cols``. Each group's nodes
    are linked to its smallest one. Returns one row per node: ``node``, ``component``.
    """
    e = saved(edges.select(node, *group_cols).distinct(), "members")
    smallest = e.groupBy(*group_cols).agg(F.min(node).alias("__m"))
    found = components.connected_components(e.join(smallest, list(group_cols)).select(node, "__m"))
    found = found.withColumnRenamed("node", node)
    return e.select(node).distinct().join(found, node, "left").select(
        node, F.coalesce("component", node).alias("component"))


def linked_components(edges: DataFrame, node: str, group_cols: Sequence[str]) -> DataFrame:
    """``node`` and ``component`` as in ``connected_components``, for nodes linked to another only.

    Groups with a single node link nothing. They are left out first, so the edges are not moved
    to their groups when few groups are shared.
    """
    with temporary_tables(edges.sparkSession) as keep:
        shared = keep(edges.groupBy(*group_cols).agg(F.min(node).alias("__m"), F.max(node).alias("__last"))
                      .filter("__m < __last").drop("__last"), "shared")
        found = components.connected_components(edges.join(shared, list(group_cols)).select(node, "__m"))
    return found.withColumnRenamed("node", node)


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """Each node with its component and the component's node count."""
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")

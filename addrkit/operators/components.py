"""Connected components of large graphs.

Links are replaced, round by round, by links to smaller nodes (the alternating large-star and
small-star steps of Kiveris and others, 2014), until every node is linked to the smallest of its
component only. The number of rounds grows with the logarithm of the number of nodes, however
long the chains and whatever the order of the ids along them. Every step is a grouped minimum,
combined before the shuffle, and a join with one row per node, so a node with very many links
is neither gathered in one task nor expanded into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrkit.session import saved, temporary_tables


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to its smallest neighbor."""
    both = links.union(links.select("low", "node")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("low"))
    return both.join(smallest, "node").filter("other > node").select(F.col("other").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("low").alias("m"))
    moved = links.join(smallest, "node").filter("low > m").select("low", "m")
    return moved.union(smallest).toDF("node", "low").distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    seen = links.select("node", F.lit(1).alias("from"), F.lit(0).alias("to")).union(
        links.select("low", F.lit(0), F.lit(1)))
    return seen.groupBy("node").agg(F.sum("from").alias("from"), F.max("to").alias("to")) \
        .filter("`from` + `to` > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all linked nodes.

    ``edges`` has two columns of one sortable type; links with a null are left out. A
    component's smallest node is part of the result, a node linked only to itself is not.
    """
    a, b = edges.columns
    links = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    with temporary_tables(edges.sparkSession) as keep:
        links = keep(links.distinct(), "links")
        while not _settled(links):
            links = keep(_small_star(keep(_large_star(links), "stars")), "links")
        return saved(links.union(links.select("low", "low").distinct()).toDF("node", "component"), "components")

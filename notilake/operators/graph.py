"""Connected components by alternating stars.

Each pass rewires every node to the least node it can see, first from its
larger neighbours and then from its smaller ones, so that any component,
a long chain included, collapses into a star within a number of passes
that grows with the logarithm of its size.  Passes go on until the edges
no longer change; there is no cap on them.  Every pass cuts its lineage with
``checkpoint()`` into the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notilake.sources import storage


def _signature(edges: DataFrame) -> tuple:
    """Count and hash sum of an edge set, equal for equal sets."""
    hashed = F.xxhash64("hi", "lo").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(hashed)).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label each node that has an edge with the least node it is connected to.

    ``edges`` holds undirected links between columns ``a`` and ``b`` of one
    orderable type.  Repeated links count once; links from a node to itself
    or to NULL are ignored.  Returns (node, component).
    """
    storage.checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"), (F.col(a) != F.col(b)).alias("link"))
    pairs = ends.where("link").select("hi", "lo").distinct().checkpoint()
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        seen = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(pairs.select("lo", "hi"))
        least = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = seen.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        roots = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(roots, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        pairs = small.union(roots).distinct().checkpoint()
    children = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
    tops = pairs.select("lo").distinct().select(F.col("lo").alias("node"), F.col("lo").alias("component"))
    return children.union(tops)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label each ``left`` node with the least ``left`` node of its component.

    ``edges`` holds (left, right) pairs, both non-null.  Left nodes that
    share a right node are linked through the least of them, so a right node
    with many left nodes adds one link each, not all pairs.  Returns
    (left node, component).
    """
    pairs = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    hubs = pairs.groupBy("r").agg(F.min("l").alias("hub"))
    found = connected_components(pairs.join(hubs, "r"), "l", "hub")
    nodes = pairs.select("l").distinct()
    return nodes.join(found, nodes.l == found.node, "left").select(
        F.col("l").alias(left), F.coalesce("component", "l").alias("component")
    )

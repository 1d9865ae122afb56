"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import checkpoint_root


def _signature(links: DataFrame) -> tuple:
    """Row count and an order-free hash sum: equal for equal sets of links."""
    row = links.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels every node of ``edges`` (two bigint columns) with the smallest node it can reach.

    Returns ``(node, component)`` for nodes that have a neighbour. Alternates
    the large-star and small-star steps, which re-hang every node on the
    smallest neighbour seen so far, until nothing changes; the number of steps
    grows with the logarithm of the graph. Minima are combined before they are
    shuffled and the joins are plain equi-joins that adaptive execution splits,
    so a node with very many neighbours does not end up in one task.
    """
    checkpoint_root(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = (
        edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    )
    before = _signature(links)
    while before[0]:
        both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        nearest = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (
            both.where("v > u").join(nearest, "u").select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        )
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(root, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        links = small.unionByName(root.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        after = _signature(links)
        if after == before:
            break
        before = after
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    )

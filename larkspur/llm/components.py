"""Connected components of a graph given as a table of links, however large or skewed.

Alternates two steps until nothing changes: every node points its larger neighbours to the
smallest node it knows, then its smaller ones.  Each step is a minimum per node and a join,
so a node with very many links is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import stored


def _to_smallest(arcs: DataFrame, larger: bool) -> DataFrame:
    """Replace the links (node, other) of each node by links to the smallest node among them."""
    smallest = arcs.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
    joined = arcs.join(smallest, "node")
    moved = joined.filter(F.col("other") > F.col("node")) if larger else joined
    links = moved.select(F.col("other").alias("node"), F.col("low").alias("other"))
    if not larger:
        links = links.union(smallest.select("node", F.col("low").alias("other")))
    return links.filter(F.col("node") != F.col("other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every node but the roots.

    ``links`` has two columns of comparable ids.  Its direction, repeated links and links from
    a node to itself don't matter; links with a null end are left out.
    """
    a, b = links.columns
    arcs = links.dropna().select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    arcs = stored(arcs.filter("node != other").distinct(), "links")
    state = None
    while True:
        both = arcs.union(arcs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        arcs = stored(_to_smallest(_to_smallest(both, larger=True), larger=False), "links")
        now = arcs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return arcs.withColumnRenamed("other", "root")
        state = now

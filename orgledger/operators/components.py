"""Connected components of a graph given as links, without gathering a component anywhere.

Alternates two rounds of grouped minima until the links no longer change: every node first links
its larger neighbours to its smallest neighbour, then its smaller ones.  The links end as stars
around each component's smallest node.  A node with very many links costs one partial minimum per
task and a skew-split join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.operators.sequence import splittable
from orgledger.session import work_dir


def _fold(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest node it can see."""
    side = links.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if larger:
        side = side.union(links.select("a", "b"))
    least = side.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    near = side.join(splittable(least), "u")
    moved = near.where(F.col("v") > F.col("u")) if larger else near.where(F.col("v") != F.col("m"))
    out = moved.select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not larger:
        out = out.union(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return out.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)`` to ``(node, component)``: the smallest node reachable.

    Nodes without links do not appear.  Null ends and links of a node to itself are ignored; no
    links give no rows.
    """
    work_dir(links.sparkSession)
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    now, seen = ordered.where("a < b").distinct().checkpoint(), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen:
            break
        seen = mark
        now = _fold(_fold(now, True), False).checkpoint()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        now.select(F.col("a"), F.col("a")).distinct()
    )

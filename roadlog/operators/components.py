"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlog.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of ``edges`` (src, dst), where the
    component is the smallest id reachable from it.

    Alternates two star operations until the edges no longer change: the first
    links every larger neighbour of a vertex to the smallest vertex around it,
    the second does so for the smaller neighbours and the vertex itself. Each
    pass shrinks every component towards a star around its smallest vertex,
    so the number of passes grows with the logarithm of a component's width.
    Every pass is written to the checkpoint folder, which keeps the lineage
    short and survives lost executors. Self links and null ends are ignored;
    an empty edge table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("src <> dst").select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    ).distinct().checkpoint()
    seen = None
    while (now := _digest(links)) != seen:
        seen = now
        links = _small_star(_large_star(links)).checkpoint()
    roots = links.select(F.col("lo").alias("id")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component"))
    )


def _digest(links: DataFrame):
    """Count and order-free hash of the edges, to tell when they settle."""
    return links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("lo", "hi"))
    ).first()


def _large_star(links: DataFrame) -> DataFrame:
    around = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo"))).select(
        F.col("hi").alias("u"), F.col("lo").alias("v")
    )
    least = around.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return around.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionByName(least.select("hi", F.col("m").alias("lo"))).distinct()

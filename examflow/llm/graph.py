"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.tables import settled


def _nearest_root(edges: DataFrame, larger_only: bool) -> DataFrame:
    """One star step: neighbours of each node are tied to the smallest node seen from it.

    The smallest neighbour is an aggregate, combined before the shuffle, so a node with very many
    neighbours gathers one value per task. The neighbours then meet it in an equi-join, which
    adaptive execution splits where one node holds most rows.
    """
    roots = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    met = edges.join(roots, "u")
    if larger_only:
        return met.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = roots.select("u", F.col("m").alias("v"))
    return met.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(own)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """`(node, component)` for every linked node, with the smallest reachable node as component.

    Repeated edges and edges in either direction are allowed; loops and edges with a null end link
    nothing and are left out. Each round is kept in the checkpoint folder. The rounds end when the edges form stars,
    which takes about as many rounds as the logarithm of the longest path.
    """
    pairs = edges.filter(f"{a} <> {b}").select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    pairs = settled(pairs.distinct())
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest_root(both, larger_only=True).filter("u > v").distinct()
        pairs = settled(_nearest_root(large, larger_only=False).filter("u > v").distinct())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = pairs.select(F.col("v").alias("u"), "v")
    return pairs.unionByName(roots).groupBy("u").agg(F.min("v").alias("v")) \
        .select(F.col("u").alias("node"), F.col("v").alias("component"))

"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlypanel.llm.shared import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge table (a, b) reaches: node, component.

    Each round points every node's larger neighbours, then its smaller ones, at its smallest neighbour.
    Rounds grow with the logarithm of the longest chain. The edges stay in tables, never on the driver.
    """
    edges = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "components")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stage(small.select("e.a", "e.b").where("a <> b").distinct(), "components")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

"""Connected components of a graph of integer ids, by alternating stars.

Each round hangs the larger neighbours of every node on its smallest one
(large star), then the smaller ones (small star), until every component is a
star around its smallest id. Only minima per node are aggregated, so no task
holds all neighbours of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytide.llm.staging import Stages


def connected(edges: DataFrame, stages: Stages, name: str = "links") -> DataFrame:
    """(node, root) for every node of `edges` (a, b) that is not the smallest id of its component.

    Loops and repeated edges are allowed, edges with a null end are ignored.
    """
    figures = {"n": F.count(F.lit(1)), "x": F.bit_xor(F.xxhash64("a", "b"))}

    def step(df: DataFrame, at: str) -> tuple[DataFrame, dict]:
        return stages.measured(df.where("a > b").distinct(), f"{name}-{at}", **figures)

    edges, before = step(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "0")
    turn = 0
    while before["n"]:
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stages.keep(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")),
                          f"{name}-{turn}-low")
        large, _ = step(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")),
                        f"{turn}-large")
        least = stages.keep(large.groupBy("a").agg(F.min("b").alias("m")), f"{name}-{turn}-least")
        small = large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        edges, now = step(small.unionByName(least.select("a", F.col("m").alias("b"))), f"{turn}-small")
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

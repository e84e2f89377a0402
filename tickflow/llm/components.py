"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of `edges` (a, b); component is its smallest reachable node.

    Large-star and small-star steps alternate until every node points at its
    component's smallest node. A step only takes minima per node, which Spark
    pre-aggregates, so a node with very many neighbours needs no large task.
    Null ends and loops are ignored; an edge list without edges gives no rows.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = edges.where("a is not null and b is not null and a != b")
    stars, before = cut(edges.select(high, low).distinct()), None
    while (now := _digest(stars)) != before:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = small.where("a != b").union(least.select("a", F.col("least").alias("b")))
        stars, before = cut(small.distinct()), now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())

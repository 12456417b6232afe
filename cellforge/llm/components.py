"""Connected components of links, by contraction in Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import cut_lineage


def component_roots(links: DataFrame) -> DataFrame:
    """For links ``a``, ``b`` (long) one row per linked value: ``node`` and the ``root`` that its component shares.

    In each round every node joins the neighbour that comes first in a random order, and links are redrawn between
    those joined to. That shrinks long chains and large stars alike, so the number of rounds grows with
    the logarithm of a component. A node with a large part of all links is reduced by partial minima before the shuffle.
    """
    def before(node: str) -> F.Column:
        return F.struct(F.xxhash64(F.lit(round_), node).alias("order"), F.col(node).alias("node"))

    steps, round_ = [], 0
    links = cut_lineage(links.where("a != b").select("a", "b").distinct())
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = (both.groupBy("a").agg(F.min(before("b")).alias("first"))
                .select(F.col("a").alias("node"), F.least("first", before("a"))["node"].alias("root")))
        step = cut_lineage(step)
        steps.append(step)
        for end in ("a", "b"):
            links = links.join(step, F.col(end) == F.col("node")).withColumn(end, F.col("root")).drop("node", "root")
        links = cut_lineage(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
        round_ += 1
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("from"), F.col("root").alias("to"))
        roots = (steps.pop().join(later, F.col("root") == F.col("from"), "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return roots

"""Mix sources to target shares with Pareto order sampling.

A document's expected number of copies is its source's target over its source's size. The whole part is
taken for certain; for the rest the documents of a source are ranked by random odds divided by inclusion
odds, and the first ones are taken until the source has its target. Inclusion odds grow with a document's size, so
that of the documents to repeat, long ones come first more often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.session import cut_lineage

#: A source's rank order is cut into so many pieces, of which only one has to be sorted to find its last document.
PIECES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int], max_copies: int) -> DataFrame:
    """The target of each source (``source``, ``source_size``): its weight's share of all sizes.

    Weights repeat over the sources by code point, null last. No target exceeds ``max_copies`` times its source's
    size; the excess is shared anew by weight. So a target is the smaller of that limit and a level times the
    weight, and the level is the largest that any set of limited sources leaves for the others.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int")).cast("double"))
    limit = F.col("source_size") * F.lit(float(max_copies))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    return levels.select(*sizes.columns, F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target"))


def rank_odds(key: Column, size: Column, mean_size: Column, seed: int) -> Column:
    """Random odds over inclusion odds. These are relative sizes; a factor that a source's documents share would not change their order."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 12) + 0.5) / F.lit(float(1 << 52))
    return random / (1 - random) / (F.greatest(size, F.lit(1)) / F.greatest(mean_size, F.lit(1.0)))


def rank_piece(odds: Column) -> Column:
    """The piece of the order that a document falls into, much the same number of documents in each."""
    return F.floor(odds / (1 + odds) * PIECES)


def mix_sources(docs: DataFrame, size: Column, *, key: str = "doc_id", source: str = "source",
                weights: Sequence[int] = (5, 2, 1), max_copies: int = 3, seed: int = 42) -> DataFrame:
    """How many copies of each document the mix takes.

    ``size`` gives a document's size from the columns of ``docs``. Returns, per row of ``docs``, the key,
    ``size``, ``source_size``, ``target`` (both of its source), ``copies`` and ``taken`` (size times copies). A null
    source is a source of its own; a null size counts as 0. The choice depends on the key, the seed and the source's
    documents alone, so that reruns agree; rows with equal keys are ranked by size. Other columns are not used.
    """
    rows = cut_lineage(docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{source}`").cast("string").alias("source"),
                                   F.coalesce(size, F.lit(0)).cast("long").alias("size")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    targets = source_targets(sources, weights, max_copies).withColumnRenamed("source", "of")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    odds = rank_odds(F.col("key"), F.col("size"), F.col("mean_size"), seed)
    ranked = (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", expected)
              .withColumn("certain", F.floor(F.col("expected") + 1e-9)).withColumn("odds", odds)
              .withColumn("piece", rank_piece(F.col("odds"))))
    pieces = ranked.groupBy(F.col("of").alias("in_source"), F.col("piece").alias("in_piece")).agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("in_source").orderBy("in_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("in_source", "in_piece", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("of", "piece").orderBy("odds", "key", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("ahead") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    missing = F.col("target") - F.col("certain") * F.col("source_size")
    extra = (F.col("certain") < max_copies) & (reached <= missing)
    return (ranked.join(pieces, F.col("of").eqNullSafe(F.col("in_source")) & (F.col("piece") == F.col("in_piece")))
            .withColumn("copies", F.col("certain") + extra.cast("int"))
            .select(F.col("key").alias(key), "size", "source_size", "target", F.col("copies").cast("int").alias("copies"),
                    (F.col("size") * F.col("copies")).cast("long").alias("taken")))

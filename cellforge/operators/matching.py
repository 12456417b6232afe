"""One-to-one greedy matching of scored pairs, computed in parallel rounds.

Sequential greedy visits pairs by score descending (ties by left, then right
id) and accepts a pair when both documents are still free. Under that strict
total order, a pair that is the best remaining choice of both its documents is
always accepted by the sequential walk, and accepting all such mutual-best
pairs at once and removing their documents leaves a problem the walk treats
the same way. Repeating until no scored pair remains gives exactly the
sequential answer; random inputs need few rounds. Each round is checkpointed
to the shared folder, so lineage stays short and an executor loss recomputes
one round at most.

Equal documents have equal scores, so they are scored and matched as one kind.
When two kinds are each other's best choice and no third ties with them, the
walk pairs their free members in order of id until one kind is used up, and so
does one round, however many copies there are.

Pairs never listed count as score 0. Once the positive pairs are exhausted,
the walk over zero-score pairs pairs the k-th smallest free left id with the
k-th smallest free right id, which is done with one ranking per group.

A small group needs no rounds: one task gets its scored pairs and makes the walk,
so they are shuffled once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.operators.tfidf import rounded
from cellforge.session import cut_lineage


#: Documents a side up to which one task matches a whole group. It holds a few matrices of all their pairs.
MOST_DOCS = 2000


def _members(docs: DataFrame, group: list[str], doc: str, side: str) -> DataFrame:
    """Each document with its kind, its place among the kind's documents and their number."""
    kind = F.col("like") if "like" in docs.columns else F.col(doc)
    whole = Window.partitionBy(*group, f"{side}_kind")
    return cut_lineage(docs.select(*group, F.col(doc).alias(f"{side}_next"), kind.alias(f"{side}_kind"))
                       .withColumn(f"{side}_used", F.row_number().over(whole.orderBy(f"{side}_next")) - 1)
                       .withColumn(f"{side}_size", F.count("*").over(whole)))


def _take(pairs: DataFrame, taken: DataFrame, members: DataFrame, group: list[str], side: str) -> DataFrame:
    """``pairs`` with one side's kinds moved on by what was taken; kinds without a free member go."""
    gone = taken.groupBy(*group, f"{side}_kind").agg(F.sum("n").alias("_n"))
    moved = (pairs.join(gone, [*group, f"{side}_kind"], "left")
             .withColumn(f"{side}_used", F.col(f"{side}_used") + F.coalesce("_n", F.lit(0))).drop("_n", f"{side}_next", f"{side}_size"))
    return moved.join(members, [*group, f"{side}_kind", f"{side}_used"])


def _best_choices(remaining: DataFrame, group: list[str]) -> DataFrame:
    """``remaining`` with each side's rank of the pair, and whether the pair belongs to two sets that tie.

    ``left_set`` and ``right_set`` stand for all best partners of a kind. Two sets tie when each member's best partners
    are exactly the other set. ``alone`` marks a pair of which neither side has another partner as good.
    """
    s9 = F.col("s9")
    of = {side: Window.partitionBy(*group, f"{side}_kind") for side in ("left", "right")}
    other = {"left": "right", "right": "left"}
    for side, rank in (("left", "l"), ("right", "r")):
        best = s9 == F.col(f"{side}_best")
        remaining = (remaining.withColumn(f"{side}_best", F.max("s9").over(of[side]))
                     .withColumn(f"{side}_set", F.bit_xor(F.when(best, F.xxhash64(f"{other[side]}_kind"))).over(of[side]))
                     .withColumn(f"{side}_ties", F.count_if(best).over(of[side]))
                     .withColumn(rank, F.row_number().over(of[side].orderBy(F.desc("s9"), f"{other[side]}_next"))))
    for side in ("right", "left"):
        best, partner = s9 == F.col(f"{side}_best"), F.when(s9 == F.col(f"{side}_best"), F.col(f"{other[side]}_set"))
        remaining = remaining.withColumn(f"{side}_tied", F.bool_and(F.when(best, s9 == F.col(f"{other[side]}_best"))).over(of[side])
                                         & (F.min(partner).over(of[side]) == F.max(partner).over(of[side])))
    return (remaining.withColumn("tied", F.expr("left_tied AND right_tied AND s9 = left_best AND s9 = right_best"))
            .withColumn("alone", F.expr("left_ties = 1 AND right_ties = 1")))


def _pair_by_rank(tied: DataFrame, lefts: DataFrame, rights: DataFrame, group: list[str]) -> DataFrame:
    """The free members of sets that tie, paired in order of id until one set is used up."""
    sets = [*group, "left_set", "right_set", "s9"]

    def placed(members: DataFrame, side: str, rank: str) -> DataFrame:
        kinds = tied.where(F.col(rank) == 1).select(*sets, f"{side}_kind", F.col(f"{side}_used").alias("_from"))
        place = F.row_number().over(Window.partitionBy(*sets).orderBy(f"{side}_next"))
        return (members.join(kinds, [*group, f"{side}_kind"]).where(F.col(f"{side}_used") >= F.col("_from"))
                .select(*sets, f"{side}_kind", f"{side}_used", place.alias("place")))

    return (placed(lefts, "left", "l").join(placed(rights, "right", "r"), [*sets, "place"])
            .select(*group, "left_kind", "right_kind", "left_used", "right_used", F.lit(1).cast("long").alias("n")))


def walk(scores: np.ndarray) -> tuple[list[int], list[int]]:
    """Rows and columns paired by descending score; of equal scores the smaller row, then the smaller column comes first."""
    free_rows, free_columns = (np.ones(n, bool) for n in scores.shape)
    rows, columns, order = [], [], np.argsort(-scores, axis=None, kind="stable")
    at, some = 0, sum(scores.shape)
    while len(rows) < min(scores.shape):
        row, column = np.divmod(order[at : at + some], scores.shape[1])
        free = free_rows[row] & free_columns[column]
        for i, j in zip(row[free].tolist(), column[free].tolist()):
            if free_rows[i] and free_columns[j]:
                free_rows[i] = free_columns[j] = False
                rows.append(i)
                columns.append(j)
        at += some
    return rows, columns


def _small_groups(left_docs: DataFrame, right_docs: DataFrame, group: list[str], left: str, right: str, most_docs: int) -> DataFrame:
    """Groups of at most ``most_docs`` documents a side, each with an id of its own."""
    ids = left_docs.select(*group, F.lit(True).alias("_left"), F.col(left).alias("_id")).union(right_docs.select(*group, F.lit(False), right))
    sizes = ids.groupBy(*group).agg(F.count_if("_left").alias("_l"), F.count_if(~F.col("_left")).alias("_r"), F.count_distinct("_left", "_id").alias("_ids"))
    return cut_lineage(sizes.where((F.greatest("_l", "_r") <= most_docs) & (F.col("_ids") == F.col("_l") + F.col("_r"))).select(*group))


def _match_small(scored: DataFrame, left_docs: DataFrame, right_docs: DataFrame, group: list[str], left: str, right: str, score: str) -> DataFrame:
    """``greedy_match`` with one task for each group."""
    schema = T.StructType([*left_docs.select(*group, left).schema, right_docs.schema[right], T.StructField(score, T.DoubleType())])
    # The group columns get names of their own, as scores may have been made from the same documents.
    docs = [side.select(*[F.col(name).alias(name) for name in group], F.lit(is_left).alias("_left"), F.col(key).alias("_id"), F.col("like" if "like" in side.columns else key).alias("_kind"))
            for side, key, is_left in ((left_docs, left, True), (right_docs, right, False))]
    pairs = scored.select(*group, F.col(left).alias("_l"), F.col(right).alias("_r"), F.col(score).alias("_exact"), rounded(F.col(score)).alias("_s9"))

    def match(key: tuple, pairs: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values("_id")
        lefts, rights = docs[docs["_left"]], docs[~docs["_left"]]
        (left_codes, left_kinds), (right_codes, right_kinds) = pd.factorize(lefts["_kind"]), pd.factorize(rights["_kind"])
        at = pd.Index(left_kinds).get_indexer(pairs["_l"]), pd.Index(right_kinds).get_indexer(pairs["_r"])
        known = (at[0] >= 0) & (at[1] >= 0)
        exact, s9 = (np.zeros((len(left_kinds), len(right_kinds))) for _ in range(2))
        exact[at[0][known], at[1][known]] = pairs["_exact"][known]
        s9[at[0][known], at[1][known]] = np.maximum(pairs["_s9"][known], 0)
        rows, columns = walk(s9[np.ix_(left_codes, right_codes)])
        found = {left: lefts["_id"].to_numpy()[rows], right: rights["_id"].to_numpy()[columns], score: exact[left_codes[rows], right_codes[columns]]}
        return pd.DataFrame({name: [value] * len(rows) for name, value in zip(group, key)} | found)

    return pairs.groupBy(*group).cogroup(docs[0].union(docs[1]).groupBy(*group)).applyInPandas(match, schema)


def greedy_match(scored: DataFrame, left_docs: DataFrame, right_docs: DataFrame, group: list[str],
                 left: str, right: str, score: str = "score", most_docs: int | None = None) -> DataFrame:
    """``(*group, left, right, score)`` accepted by greedy descending matching.

    ``left_docs`` and ``right_docs`` list every document id per group. A column
    ``like`` in them names the document that stands for all equal ones; without
    it each stands for itself. ``scored`` lists pairs of such documents with
    their score (unlisted pairs score 0). With equal sides every document is
    matched; otherwise the larger side keeps leftovers. Groups of up to
    ``most_docs`` documents a side (``MOST_DOCS`` by default) are matched in one task each.
    """
    most_docs = MOST_DOCS if most_docs is None else most_docs
    if group and most_docs:
        small = _small_groups(left_docs, right_docs, group, left, right, most_docs)
        matched = _match_small(*[df.join(small, group, "left_semi") for df in (scored, left_docs, right_docs)], group, left, right, score)
        large = [df.join(small, group, "left_anti") for df in (scored, left_docs, right_docs)]
        return matched if large[1].isEmpty() else matched.unionByName(greedy_match(*large, group, left, right, score, 0))
    lefts, rights = _members(left_docs, group, left, "left"), _members(right_docs, group, right, "right")
    scores = scored.select(*group, F.col(left).alias("left_kind"), F.col(right).alias("right_kind"), F.col(score).alias("exact"))
    remaining = cut_lineage(scores.select(*group, "left_kind", "right_kind", rounded(F.col("exact")).alias("s9")).where("s9 > 0")
                            .join(lefts.where("left_used = 0"), [*group, "left_kind"])
                            .join(rights.where("right_used = 0"), [*group, "right_kind"]))
    both = F.least(F.col("left_size") - F.col("left_used"), F.col("right_size") - F.col("right_used"))
    rounds = []
    while not remaining.isEmpty():
        choices = cut_lineage(_best_choices(remaining, group).where("(l = 1 AND r = 1) OR (tied AND NOT alone AND (l = 1 OR r = 1))"))
        taken = choices.where("l = 1 AND r = 1 AND (alone OR NOT tied)").select(
            *group, "left_kind", "right_kind", "left_used", "right_used", F.when(F.col("alone"), both).otherwise(1).cast("long").alias("n"))
        tied = choices.where("tied AND NOT alone")
        if not tied.isEmpty():
            taken = cut_lineage(taken.unionByName(_pair_by_rank(tied, lefts, rights, group)))
        rounds.append(taken)
        remaining = cut_lineage(_take(_take(remaining, taken, lefts, group, "left"), taken, rights, group, "right"))
    ids = [F.col("left_next").alias(left), F.col("right_next").alias(right)]
    left_free, right_free = lefts, rights
    accepted = None
    if rounds:
        runs = rounds[0]
        for taken in rounds[1:]:
            runs = runs.unionByName(taken)
        each = (runs.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("n").cast("int") - 1)))
                .withColumn("left_used", F.col("left_used") + F.col("i")).withColumn("right_used", F.col("right_used") + F.col("i")))
        accepted = cut_lineage(each.join(lefts, [*group, "left_kind", "left_used"]).join(rights, [*group, "right_kind", "right_used"])
                               .select(*group, "left_kind", "right_kind", "left_next", "right_next"))
        left_free = lefts.join(accepted, [*group, "left_next"], "left_anti")
        right_free = rights.join(accepted, [*group, "right_next"], "left_anti")
    in_group = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    rest = (left_free.select(*group, "left_kind", "left_next", F.row_number().over(in_group.orderBy("left_next")).alias("place"))
            .join(right_free.select(*group, "right_kind", "right_next", F.row_number().over(in_group.orderBy("right_next")).alias("place")),
                  [*group, "place"]).drop("place"))
    matched = rest if accepted is None else accepted.unionByName(rest)
    # A pair of the rest scores 0 after rounding; its exact score may be tiny instead.
    return (matched.join(scores, [*group, "left_kind", "right_kind"], "left")
            .select(*group, *ids, F.coalesce("exact", F.lit(0.0)).alias(score)))

"""Document matching jobs over ``match_docs``: TF-IDF, cosine scores, top-k and one-to-one pairing.

Each batch is fitted on its own. The fit counts one extra
empty document (the separator line between the two sides), so ``N`` is the
batch's document count plus one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellforge.functions.text import TERM_PATTERN, terms
from cellforge.operators.matching import greedy_match
from cellforge.operators.tfidf import cosine_positive, hashed_terms, rounded, tfidf_weights as fit
from cellforge.session import cut_lineage
from cellforge.sources.tables import read_table

GROUP = ["batch_id"]
SEPARATOR_DOCS = 1


def _docs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "match_docs")


def batch_weights(docs: DataFrame, hashed: bool = False) -> DataFrame:
    """``(batch_id, side, position, term, weight)`` fitted per batch."""
    term_column = hashed_terms(F.col("text")) if hashed else None
    return fit(docs, GROUP, ["side", "position"], "text", SEPARATOR_DOCS, term_column)


def _side(weights: DataFrame, side: str, key: str) -> DataFrame:
    return (weights.where(F.col("side") == side)
            .select(*GROUP, F.col("position").alias(key), "term", "weight"))


def positive_scores(weights: DataFrame, **kept) -> DataFrame:
    """``(batch_id, left_position, right_position, score)`` for pairs sharing a term."""
    return cosine_positive(_side(weights, "left", "left_position"),
                           _side(weights, "right", "right_position"), "batch_id",
                           "left_position", "right_position", **kept)


def _positions(docs: DataFrame, side: str, key: str) -> DataFrame:
    return docs.where(F.col("side") == side).select(*GROUP, F.col("position").alias(key), *[c for c in docs.columns if c == "like"])


def with_likes(docs: DataFrame, term_list: Column) -> DataFrame:
    """``(batch_id, side, position, like)``: the smallest position on the same side with the same terms, counts included."""
    keyed = docs.select(*GROUP, "side", "position", F.sha2(F.coalesce(F.array_join(F.array_sort(term_list), " "), F.lit("")), 256).alias("terms"))
    first = keyed.groupBy(*GROUP, "side", "terms").agg(F.min("position").alias("like"))
    return keyed.join(first, [*GROUP, "side", "terms"]).drop("terms")


def all_pair_scores(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Every left-right pair of each batch with its cosine score (0 when no term is shared)."""
    # A term of no weight lists the documents that have no other.
    listed = docs.select(*GROUP, "side", "position", F.lit(None).cast("string").alias("term"), F.lit(0.0).alias("weight"))
    return positive_scores(weights.unionByName(listed), zeros=True)


def tfidf_weights(spark: SparkSession, table_dir: str) -> DataFrame:
    """TF-IDF weight of every term in every document of each batch, unit length per document."""
    return batch_weights(_docs(spark, table_dir))


_TERM_SQL = TERM_PATTERN.replace("'", "''")

_WEIGHTS_CTE = f"""
WITH docs AS (SELECT batch_id, side, position, text FROM match_docs),
sizes AS (SELECT batch_id, count(*) + 1 AS n FROM docs GROUP BY batch_id),
tok AS (SELECT batch_id, side, position, unnest(regexp_extract_all(lower(text), '{_TERM_SQL}')) AS term
        FROM docs),
tf AS (SELECT batch_id, side, position, term, count(*) AS tf FROM tok GROUP BY ALL),
dfreq AS (SELECT batch_id, term, count(*) AS df FROM tf GROUP BY ALL),
raw AS (SELECT tf.batch_id, side, position, term,
               tf * (ln((1.0 + n) / (1.0 + df)) + 1.0) AS raw
        FROM tf JOIN dfreq USING (batch_id, term) JOIN sizes USING (batch_id)),
w AS (SELECT batch_id, side, position, term,
             raw / sqrt(sum(raw * raw) OVER (PARTITION BY batch_id, side, position)) AS weight
      FROM raw),
pos AS (
  SELECT l.batch_id, l.left_position, r.right_position, coalesce(s.score, 0.0) AS score
  FROM (SELECT batch_id, position AS left_position FROM docs WHERE side = 'left') l
  JOIN (SELECT batch_id, position AS right_position FROM docs WHERE side = 'right') r USING (batch_id)
  LEFT JOIN (
    SELECT a.batch_id, a.position AS left_position, b.position AS right_position,
           sum(a.weight * b.weight) AS score
    FROM w a JOIN w b ON a.batch_id = b.batch_id AND a.term = b.term
    WHERE a.side = 'left' AND b.side = 'right' GROUP BY ALL
  ) s USING (batch_id, left_position, right_position)
)
"""

TFIDF_WEIGHTS_SQL = _WEIGHTS_CTE + "SELECT batch_id, side, position, term, weight FROM w"


def cosine_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cosine similarity of every left and right document pair within each batch."""
    docs = _docs(spark, table_dir)
    return all_pair_scores(docs, batch_weights(docs))


COSINE_SCORES_SQL = _WEIGHTS_CTE + "SELECT batch_id, left_position, right_position, score FROM pos"


def top_k(scores: DataFrame, k: int) -> DataFrame:
    """Each left document's ``k`` best right documents: score (9 decimals) desc, then position."""
    order = Window.partitionBy(*GROUP, "left_position").orderBy(
        rounded(F.col("score")).desc(), F.col("right_position"))
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*GROUP, "left_position", F.col("rank").cast("int"), "right_position", "score"))


def match_top_k(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """For each left document of each batch, its ``k`` best right documents by cosine."""
    docs = _docs(spark, table_dir)
    # Documents that share no term score 0 and follow by position, so only the first k of a batch can be needed.
    rights = _positions(docs, "right", "right_position")
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy("right_position"))
    first = rights.withColumn("place", place).where(F.col("place") <= k).drop("place")
    zeros = _positions(docs, "left", "left_position").join(first, GROUP).withColumn("score", F.lit(0.0))
    scores = positive_scores(batch_weights(docs), best=k).unionByName(zeros)
    return top_k(scores.groupBy(*GROUP, "left_position", "right_position").agg(F.max("score").alias("score")), k)


MATCH_TOP_K_SQL = _WEIGHTS_CTE + """
SELECT batch_id, left_position, rank::INTEGER AS rank, right_position, score FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id, left_position
                               ORDER BY round(score, 9) DESC, right_position) AS rank FROM pos)
WHERE rank <= 5
"""


def match(docs: DataFrame, hashed: bool = False) -> DataFrame:
    """Greedy one-to-one pairs per batch (exact or hashed terms), scored by the exact cosine."""
    likes = cut_lineage(with_likes(docs, hashed_terms(F.col("text")) if hashed else terms(F.col("text"))))
    firsts = likes.where(F.col("position") == F.col("like"))
    scored = cut_lineage(positive_scores(batch_weights(docs, hashed).join(firsts, [*GROUP, "side", "position"], "left_semi")))
    pairs = greedy_match(scored, _positions(likes, "left", "left_position"),
                         _positions(likes, "right", "right_position"), GROUP,
                         "left_position", "right_position")
    if not hashed:
        return pairs
    # Report the exact cosine of each accepted pair, computed for those pairs only.
    exact = batch_weights(docs)
    chosen = pairs.select(*GROUP, "left_position", "right_position")
    lw = _side(exact, "left", "left_position").join(chosen, GROUP + ["left_position"])
    rw = _side(exact, "right", "right_position")
    sums = (lw.join(rw.withColumnRenamed("weight", "wr"), GROUP + ["right_position", "term"])
            .groupBy(*GROUP, "left_position", "right_position")
            .agg(F.sum(F.col("weight") * F.col("wr")).alias("score")))
    return (chosen.join(sums, GROUP + ["left_position", "right_position"], "left")
            .select(*GROUP, "left_position", "right_position",
                    F.coalesce(F.col("score"), F.lit(0.0)).alias("score")))


def match_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Within each batch, pair left and right documents one to one by greedy descending cosine."""
    return match(_docs(spark, table_dir))


def hashed_match_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """As ``match_documents`` with terms hashed into 2^18 buckets; scores are exact cosines."""
    return match(_docs(spark, table_dir), hashed=True)


MATCH_DOCUMENTS_SQL = (_WEIGHTS_CTE.replace("WITH docs AS", "WITH RECURSIVE docs AS", 1) + """,
ranked AS (SELECT *, round(score, 9) AS s9 FROM pos),
steps AS (
  SELECT batch_id, 0 AS step, []::BIGINT[] AS used_l, []::BIGINT[] AS used_r,
         NULL::BIGINT AS l, NULL::BIGINT AS r
  FROM (SELECT DISTINCT batch_id FROM docs)
  UNION ALL
  SELECT s.batch_id, s.step + 1, list_append(s.used_l, b.left_position),
         list_append(s.used_r, b.right_position), b.left_position, b.right_position
  FROM steps s, LATERAL (
    SELECT left_position, right_position FROM ranked p
    WHERE p.batch_id = s.batch_id AND NOT list_contains(s.used_l, p.left_position)
      AND NOT list_contains(s.used_r, p.right_position)
    ORDER BY s9 DESC, left_position, right_position LIMIT 1) b
)
SELECT s.batch_id, s.l AS left_position, s.r AS right_position, p.score
FROM steps s JOIN pos p ON p.batch_id = s.batch_id AND p.left_position = s.l
                        AND p.right_position = s.r
WHERE s.step > 0
""")


def match_quality_by_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per matching batch the accepted pairs, their mean and smallest cosine, and those that share no term.

    A batch with documents on one side only has no pairs and null scores.
    """
    docs = _docs(spark, table_dir)
    quality = match(docs).groupBy("batch_id").agg(
        F.count("*").alias("pairs"), F.avg("score").alias("mean_score"), F.min("score").alias("min_score"),
        F.count_if(F.col("score") == 0).alias("zero_pairs"))
    return (docs.select("batch_id").distinct().join(quality, "batch_id", "left")
            .select("batch_id", F.coalesce("pairs", F.lit(0)).alias("pairs"), "mean_score", "min_score",
                    F.coalesce("zero_pairs", F.lit(0)).alias("zero_pairs")))

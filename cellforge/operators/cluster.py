"""k-means over post vectors, nearest-centre assignment and clustering cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.functions.vectors import literal_vector, squared_distance


def fit_kmeans(vectors: DataFrame, k: int = 2, max_iter: int = 10, seed: int = 1,
               vector: str = "vector") -> KMeansModel:
    """k-means from ``k`` input vectors drawn at random, at most ``max_iter`` rounds.

    ``tol`` is 0, so it stops early only when no centre moves.
    """
    km = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, tol=0.0,
                featuresCol="features", predictionCol="cluster")
    return km.fit(vectors.select(array_to_vector(F.col(vector)).alias("features")))


def centres_of(model: KMeansModel) -> list[list[float]]:
    """All ``k`` centres; when equal vectors were drawn as starts, the last centre stands for those merged with it."""
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return centres + [list(centres[-1]) for _ in range(model.getK() - len(centres))]


def nearest_centre(vector: Column, centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(cluster, distance) of the nearest centre; ties go to the lower index."""
    best = None
    for i, c in enumerate(centres):
        cand = F.struct(squared_distance(vector, literal_vector(c)).alias("d2"),
                        F.lit(i).alias("cluster"))
        best = cand if best is None else F.least(best, cand)
    return best["cluster"].cast("int"), F.sqrt(best["d2"])


def assign(vectors: DataFrame, centres: Sequence[Sequence[float]], key: str = "row_key",
           vector: str = "vector") -> DataFrame:
    """``(key, cluster, distance)`` for every vector against fixed centres; no rows without centres."""
    if not centres:
        return vectors.limit(0).select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    cluster, distance = nearest_centre(F.col(vector), centres)
    return vectors.select(key, cluster.alias("cluster"), distance.alias("distance"))


def cost(assigned: DataFrame) -> DataFrame:
    """One row: points, sum of distances (the cost the forum report has always shown) and sum of squared distances."""
    return assigned.agg(
        F.count(F.lit(1)).alias("points"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("sum_distance"),
        F.coalesce(F.sum(F.col("distance") * F.col("distance")), F.lit(0.0)).alias("sum_squared_distance"))


def centre_summary(assigned: DataFrame, centres: Sequence[Sequence[float]]) -> DataFrame:
    """``(cluster, centre, size, cost)`` with cost the members' summed squared distance."""
    spark = assigned.sparkSession
    stats = (assigned.groupBy("cluster")
             .agg(F.count(F.lit(1)).alias("size"),
                  F.sum(F.col("distance") * F.col("distance")).alias("cost")))
    table = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)],
                                  "cluster int, centre array<double>")
    return (table.join(stats, "cluster", "left")
            .select("cluster", "centre", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))

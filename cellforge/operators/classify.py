"""Relation classification: one-hot features and a linear soft-margin SVM.

Categorical columns are one-hot encoded with one indicator per level, levels
sorted by code point and none dropped; a null or unseen level gives all
zeros. Numeric features are appended unscaled. Rows carry the positions of
their indicators, never the zeros between them.

A trained model is a table with one row per feature and one for the intercept.
It is saved as Parquet, and prediction joins it to the rows by level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.operators import svm
from cellforge.session import cut_lineage

CATEGORICAL = ["drug_text", "effect_text", "trigger_word", "negation", "forum"]
NUMERIC = ["distance", "drugs_in_between", "se_in_between", "sentences_in_between"]
POSITIVE = "valid"


def label_of(rel_type: Column) -> Column:
    """1 when the label text is exactly 'valid'; null, 'Valid' and 'invalid' give 0."""
    return rel_type.eqNullSafe(POSITIVE).cast("int")


def unfit_reason(df: DataFrame) -> Column:
    """'null:<column>' for the first numeric feature that is null or NaN, else null."""
    reason = F.lit(None).cast("string")
    for c in reversed(NUMERIC):
        reason = F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(f"null:{c}")).otherwise(reason)
    return reason


def levels(df: DataFrame) -> DataFrame:
    """``(index, column, level)``: each categorical column's distinct non-null values in order, numbered through."""
    values = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(c).alias("column"), F.col(c).alias("level"))
                       for i, c in enumerate(CATEGORICAL)])
    found = df.select(F.inline(values)).where(F.col("level").isNotNull()).distinct()
    # Ranges of levels are numbered apart, then moved on by what the ranges before them hold.
    ranged = cut_lineage(found.repartitionByRange("place", "level").withColumn("part", F.spark_partition_id()))
    ahead = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(ahead, F.lit(0)).alias("before"))
    index = F.row_number().over(Window.partitionBy("part").orderBy("place", "level")) - 1 + F.col("before")
    return cut_lineage(ranged.join(before, "part").select(index.cast("int").alias("index"), "column", "level"))


def _by_level(df: DataFrame, table: DataFrame, value: str) -> tuple[DataFrame, list[Column]]:
    """``df`` joined to the table's ``value`` for the level of each categorical column, and those values."""
    found = []
    for c in CATEGORICAL:
        own = table.where(F.col("column") == c).select(F.col("level").alias(f"{c}__level"), F.col(value).alias(f"{c}__value"))
        df = df.join(own, F.col(c) == F.col(f"{c}__level"), "left").drop(f"{c}__level")
        found.append(F.col(f"{c}__value"))
    return df, found


def one_hot_features(df: DataFrame) -> DataFrame:
    """``(system_id, features, label)``: indicators per level, then numerics as stored (null stays null)."""
    table = levels(df)
    positions = F.sequence(F.lit(0), F.lit(table.count() - 1)) if not table.isEmpty() else F.array().cast("array<int>")
    placed, found = _by_level(df, table, "index")
    hot = F.array(*found)
    indicators = F.transform(positions, lambda i: F.coalesce(F.array_contains(hot, i), F.lit(False)).cast("double"))
    numeric = F.array(*[F.col(c).cast("double") for c in NUMERIC])
    return placed.select("system_id", F.concat(indicators, numeric).alias("features"),
                         label_of(F.col("rel_type")).alias("label"))


def fit_svm(train: DataFrame, table: DataFrame, c: float = 1.0) -> DataFrame:
    """``(index, name, column, level, weight)`` of a linear SVM on rows with every numeric present.

    ``table`` has the levels to encode. The intercept has index -1.
    """
    placed, found = _by_level(train, table, "index")
    rows = placed.select(
        F.array(*[F.coalesce(at, F.lit(-1)) for at in found]).alias("hot"),
        F.array(*[F.col(name).cast("double") for name in NUMERIC]).alias("numbers"),
        (2.0 * label_of(F.col("rel_type")) - 1.0).alias("sign"))
    n_levels = table.count()
    weights = svm.fit(rows, n_levels, len(NUMERIC), c).tolist()
    spark = train.sparkSession
    by_level = spark.createDataFrame(list(enumerate(weights[:n_levels])), "index int, weight double")
    others = [(n_levels + i, name, name, None, weights[n_levels + i]) for i, name in enumerate(NUMERIC)]
    others.append((-1, "intercept", None, None, weights[-1]))
    return (table.join(by_level, "index").select("index", F.concat_ws("=", "column", "level").alias("name"), "column", "level", "weight")
            .unionByName(spark.createDataFrame(others, "index int, name string, column string, level string, weight double")))


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` plus ``margin`` (w.x + b) and ``prediction_`` (1 when margin > 0); null when a numeric is missing."""
    fixed = {row["name"]: row["weight"] for row in model.where(F.col("level").isNull()).collect()}
    scored, found = _by_level(df, model.where(F.col("level").isNotNull()), "weight")
    margin = F.lit(fixed["intercept"])
    for weight in found:
        margin = margin + F.coalesce(weight, F.lit(0.0))
    for c in NUMERIC:
        margin = margin + F.col(c) * F.lit(fixed[c])
    margin = F.when(unfit_reason(df).isNull(), margin)
    return (scored.withColumn("margin", margin).withColumn("prediction_", (F.col("margin") > 0).cast("int"))
            .drop(*[f"{c}__value" for c in CATEGORICAL]))

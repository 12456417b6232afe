"""Relation-classifier jobs over ``relation_candidates``: ingest, features, train, predict."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import classify as M
from cellforge.session import scratch_path
from cellforge.sources.tables import read_table


def _candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "relation_candidates")


def validate(df: DataFrame) -> DataFrame:
    return df.withColumn("reason", M.unfit_reason(df)).withColumn("valid", F.col("reason").isNull())


def ingest_relation_candidates(spark: SparkSession, table_dir: str,
                               output_path: str | None = None) -> DataFrame:
    """Validate candidates: fit rows to ``training/``, unfit rows with a reason to ``quarantine/``."""
    checked = validate(_candidates(spark, table_dir))
    out = output_path or scratch_path(spark, "relation_ingest")
    checked.where("valid").drop("valid", "reason").write.mode("errorifexists").parquet(f"{out}/training")
    checked.where(~F.col("valid")).drop("valid").write.mode("errorifexists").parquet(f"{out}/quarantine")
    training = spark.read.parquet(f"{out}/training").select(
        "system_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
    quarantine = spark.read.parquet(f"{out}/quarantine").select(
        "system_id", F.lit(False).alias("valid"), "reason")
    return training.unionByName(quarantine)


INGEST_RELATION_CANDIDATES_SQL = "SELECT system_id, reason IS NULL AS valid, reason FROM (SELECT system_id, CASE " + " ".join(
    f"WHEN {c} IS NULL OR isnan({c}) THEN 'null:{c}'" for c in M.NUMERIC) + " END AS reason FROM relation_candidates)"


def one_hot_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """One-hot categorical levels plus unscaled numerics, and the binary label, per candidate."""
    return M.one_hot_features(_candidates(spark, table_dir))


@dataclass
class TrainRun:
    model: DataFrame
    model_path: str
    rows_used: int
    rows_left_out: int


def run_train(spark: SparkSession, candidates: DataFrame, model_path: str, c: float = 1.0) -> TrainRun:
    """Fit the SVM on rows with every numeric feature present and save its table of weights.

    Levels come from all candidates, so the features match ``one_hot_features``.
    """
    checked = validate(candidates)
    train = checked.where("valid").drop("valid", "reason").cache()
    used = train.count()
    left_out = checked.where(~F.col("valid")).count()
    M.fit_svm(train, M.levels(candidates), c).write.parquet(model_path)
    train.unpersist()
    return TrainRun(spark.read.parquet(model_path), model_path, used, left_out)


def train_relation_svm(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Weights and intercept of a linear SVM (C = 1) on the one-hot relation features."""
    run = run_train(spark, _candidates(spark, table_dir), model_path or scratch_path(spark, "relation_svm"))
    return run.model.select("index", "name", "weight")


def predict_relations(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Margin and predicted label of every candidate under a saved model (trained here if none given)."""
    path = model_path
    if path is None:
        path = run_train(spark, _candidates(spark, table_dir), scratch_path(spark, "relation_svm")).model_path
    scored = M.predict(spark.read.parquet(path), _candidates(spark, table_dir))
    return scored.select("system_id", "margin", F.col("prediction_").alias("prediction"))


@dataclass
class ClassifyRun:
    predictions: DataFrame
    accuracy: float
    rows_left_out: int
    model_path: str


def run_classify(spark: SparkSession, candidates: DataFrame, model_path: str) -> ClassifyRun:
    """Train, then score the training rows and report accuracy as a share."""
    run = run_train(spark, candidates, model_path)
    rows = validate(candidates).where("valid").drop("valid", "reason")
    scored = M.predict(run.model, rows).select(
        "system_id", M.label_of(F.col("rel_type")).alias("label"),
        F.col("prediction_").alias("prediction"))
    acc = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    return ClassifyRun(scored, float(acc or 0.0), run.rows_left_out, model_path)


def classify_relations(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the candidates and label them; accuracy is reported by ``run_classify``."""
    return run_classify(spark, _candidates(spark, table_dir),
                        model_path or scratch_path(spark, "relation_svm")).predictions


def relation_accuracy_by_forum(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Where the trained classifier errs on its own training rows, by forum and negation as stored."""
    run = run_train(spark, _candidates(spark, table_dir), model_path or scratch_path(spark, "relation_svm"))
    rows = validate(_candidates(spark, table_dir)).where("valid").drop("valid", "reason")
    scored = M.predict(run.model, rows).select("forum", "negation", M.label_of(F.col("rel_type")).alias("label"), F.col("prediction_").alias("prediction"))
    return scored.groupBy("forum", "negation").agg(
        F.count("*").alias("candidates"), F.count_if(F.expr("label = 0 AND prediction = 1")).alias("false_valid"),
        F.count_if(F.expr("label = 1 AND prediction = 0")).alias("false_invalid"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))

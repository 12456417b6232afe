"""Turn raw documents into packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of tables. ``run`` writes
what a stage returns to the cluster's shared folder and reads it again for the next one, so that lost executors
cost the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import mixing, neighbours, packing, repetition, simhash
from cellforge.llm.jobs import ranks_file, read_table, word_count
from cellforge.session import scratch_path


def _apart(docs: DataFrame) -> DataFrame:
    """The text beside all other columns as one, so that no added column can clash with them."""
    return docs.select("text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("row"))


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*["text" if name == "text" else F.col(f"row.`{name}`").alias(name) for name in columns])


def drop_repetitive(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the repetition rules keep. Null and empty texts go; repeated rows are judged alike."""
    judged = repetition.apply_repetition_rules(_apart(docs), keep_text=True)
    return _together(judged.where("kept"), docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the labelled ones among them. Without labels all go."""
    model = neighbours.train_neighbours(docs, read_table(spark, table_dir, "labels"), "quality")
    scored = neighbours.score_quality(_apart(docs), model, keep_text=True)
    return _together(scored.where("predicted = 1"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Rows with equal ids are one document and stay together."""
    groups = simhash.near_duplicate_components(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Texts without words are the last to be repeated or left out first."""
    mixed = mixing.mix_sources(docs, word_count("text"))
    copies = mixed.groupBy(F.col("doc_id").alias("_of")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    repeated = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_of"))).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*[f"`{name}`" for name in docs.columns])


def pack_documents(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The place of every piece of every document, copies included, in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, ranks_file()))


STAGES = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one makes."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, table_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

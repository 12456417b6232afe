"""Jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``conversations``.

Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR`` names, unless a job is given another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm import credentials, filter_audit, hidden_markov, licenses, main_text, mixing, neighbours, packing, ranked_search, repetition, simhash
from cellforge.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def ranks_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def fold(key: str, of: int) -> Column:
    """A document's fold, from 0, by a checksum of its key."""
    return F.crc32(F.col(key).cast("string")) % of


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0))


def license_notices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return licenses.scan_licenses(read_table(spark, table_dir, "documents"))


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's quality score, learnt from the labels of three folds of four."""
    docs, labels = read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels")
    model = neighbours.train_neighbours(docs, labels.where(fold("doc_id", 4) != 2), "quality")
    scored = neighbours.score_quality(docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def page_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, table_dir, "pages")).select("page_id", "url", "text", "n_chars")


def repetition_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's repetition measures and whether the quality rules keep it."""
    found = repetition.apply_repetition_rules(read_table(spark, table_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "covered", "longest_repeat")


def language_model_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's likelihood by a hidden Markov model trained on four folds of five."""
    docs = read_table(spark, table_dir, "documents")
    scored = hidden_markov.score_texts(docs, fold("doc_id", 5) != 1)
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each piece of every document in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.token_pieces(read_table(spark, table_dir, "documents"), ranks_file(tokenizer_dir)))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2 and 1 in turn."""
    mixed = mixing.mix_sources(read_table(spark, table_dir, "documents"), word_count("text"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_components(read_table(spark, table_dir, "documents"))


def filter_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, alone and in every order."""
    return filter_audit.audit_filters(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels"))


def benchmark_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))


def secret_spans(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many secrets of each pattern every document holds, where all secrets are, and a digest of the patterns' places."""
    found = credentials.scan_secrets(read_table(spark, table_dir, "documents").select("doc_id", "text"), ranks_file(tokenizer_dir))

    def written(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda one: F.concat_ws(":", one["kind"], one["start"], one["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda one: one["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("secrets", lambda one: one["kind"] != "guess")
    return found.select("doc_id", *map(count, credentials.KINDS), F.sha2(written(patterns), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))

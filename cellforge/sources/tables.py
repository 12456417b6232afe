"""Typed scans of the input tables.

Every table is read with its declared schema, so a file with drifted types
fails at the scan instead of deep inside a job, and Parquet can prune columns
and push filters from the first operator on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GRADE_COLUMNS_ALL = [
    "a_plus", "a", "a_minus", "b_plus", "b", "b_minus", "c_plus", "c", "c_minus",
    "d_plus", "d", "d_minus", "f", "w",
]

SCHEMAS: dict[str, T.StructType] = {
    "post_cells": T.StructType([
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("value", T.StringType()),
    ]),
    "forum_rows": T.StructType([
        T.StructField("row_key", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]),
    "grade_records": T.StructType(
        [
            T.StructField("line_no", T.LongType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("year_term", T.StringType()),
            T.StructField("subject", T.StringType()),
            T.StructField("number", T.IntegerType()),
            T.StructField("course_title", T.StringType()),
        ]
        + [T.StructField(c, T.LongType()) for c in GRADE_COLUMNS_ALL]
        + [T.StructField("primary_instructor", T.StringType())]
    ),
    "relation_candidates": T.StructType(
        [T.StructField(c, T.StringType()) for c in (
            "system_id", "message", "drug_id", "side_effect_id", "drug_text",
            "effect_text", "trigger_word", "negation", "forum")]
        + [T.StructField(c, T.DoubleType()) for c in (
            "distance", "drugs_in_between", "se_in_between", "sentences_in_between")]
        + [T.StructField("rel_type", T.StringType())]
    ),
    "corpus_lines": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "match_docs": T.StructType([
        T.StructField("batch_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("text", T.StringType()),
    ]),
    "lexicon": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]),
    "gazetteer": T.StructType([
        T.StructField("phrase", T.StringType()),
        T.StructField("entity_type", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Scan ``<table_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


#: Texts that stand for a missing value in a CSV field, compared exactly.
MISSING = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
           "NaN", "None", "n/a", "nan", "null")


def read_csv_table(spark: SparkSession, path: str, name: str, line_end: str = "\n") -> DataFrame:
    """Scan CSV files at ``path`` (a file, folder or glob) as table ``name``, with its declared types.

    The files carry a header line, and lines end in ``line_end``; a doubled quote inside a quoted field is a literal quote. Fields may hold line
    breaks, so a file is read by one task: give a large table many files. Empty fields and ``MISSING`` markers are null,
    quoted or not. A field that does not fit its type stops the scan rather than turn silently into a null.
    """
    schema = SCHEMAS[name]
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    lines = (spark.read.schema(text).option("header", True).option("quote", '"').option("escape", '"')
             .option("multiLine", True).option("lineSep", line_end).option("mode", "FAILFAST").csv(path))
    return lines.select(*[F.when(~F.col(f.name).isin(*MISSING), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])

"""Storage for cell tables and other tables that are rewritten by version.

Parquet has no in-place update, so a cell table is an append-only set of cell
versions and readers take the newest version of each cell (see
``operators.cells.cell_snapshot``). Tables that are replaced as a whole, such as
a compacted snapshot, are written as committed versions: the data lands in a
folder of its own, partitioned by ``commit_key`` and ``commit_attempt``, and only
then is a row added to the ``_commits`` table beside it. Readers see a version
only after its commit row exists, so the previous version stays readable while
a new one is being written, and a retried write never mixes with a failed one.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("value", T.StringType()),
])

_COMMITS_SCHEMA = T.StructType([
    T.StructField("commit_key", T.LongType()),
    T.StructField("commit_attempt", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def ensure_cell_table(spark: SparkSession, path: str) -> None:
    """Create an empty cell table at ``path`` unless one exists (append never needs more)."""
    spark.createDataFrame([], CELL_SCHEMA).write.mode("ignore").parquet(path)


def append_cells(cells: DataFrame, path: str) -> None:
    """Append cell versions; a later ``ts`` (then ``seq``) supersedes older versions on read."""
    cells.select([f.name for f in CELL_SCHEMA.fields]).write.mode("append").parquet(path)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All stored versions of a cell table (an absent table reads as empty)."""
    df = _read_or_none(spark, path, CELL_SCHEMA)
    return df if df is not None else spark.createDataFrame([], CELL_SCHEMA)


def write_by_target_table(cells: DataFrame, path: str) -> None:
    """Append cells to the table named in each row's ``target_table`` column.

    All tables share one folder partitioned by ``target_table``, so a reader of
    one table prunes the others away at planning time. Names that start with an underscore get
    a second one in the folder's name, as some of them have a meaning there.
    """
    name = F.col("target_table")
    (cells.select(F.when(name.startswith("_"), F.concat(F.lit("_"), name)).otherwise(name).alias("target_table"), *[f.name for f in CELL_SCHEMA.fields])
     .write.mode("append").partitionBy("target_table").parquet(path))


def read_target_tables(spark: SparkSession, path: str) -> DataFrame:
    """The current cells of all tables below ``path``, each with its ``target_table``; a filter on it reads that table alone."""
    schema = T.StructType(CELL_SCHEMA.fields + [T.StructField("target_table", T.StringType())])
    newest = F.max_by(F.struct("ts", "seq", "value"), F.struct("ts", "seq"))
    name = F.col("target_table")
    stored = spark.read.schema(schema).parquet(path).withColumn("target_table", F.when(name.startswith("_"), F.expr("substring(target_table, 2)")).otherwise(name))
    return (stored.groupBy("target_table", "row_key", "family", "qualifier")
            .agg(newest.alias("cell")).select("target_table", "row_key", "family", "qualifier", "cell.*"))


def commit(df: DataFrame, path: str, key: int) -> bool:
    """Write ``df`` as version ``key`` of the table at ``path`` and commit it.

    Returns False without writing when version ``key`` is already committed, so a
    replayed write (for example a restarted micro-batch) is a no-op.
    """
    spark = df.sparkSession
    if key in committed_keys(spark, path):
        return False
    attempt = uuid.uuid4().hex
    (df.withColumn("commit_key", F.lit(key).cast("long"))
     .withColumn("commit_attempt", F.lit(attempt))
     .write.mode("append").partitionBy("commit_key", "commit_attempt").parquet(path))
    (spark.createDataFrame([(key, attempt)], "commit_key long, commit_attempt string")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(f"{path}/_commits"))
    return True


def commit_next(df: DataFrame, path: str) -> int:
    """Write ``df`` as the newest version of the table at ``path`` and return its key.

    Batch jobs use this: a second run on a path replaces what the first one wrote.
    """
    key = max(committed_keys(df.sparkSession, path), default=-1) + 1
    commit(df, path, key)
    return key


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    return _read_or_none(spark, f"{path}/_commits", _COMMITS_SCHEMA)


def committed_keys(spark: SparkSession, path: str) -> set[int]:
    """Keys of committed versions (a small list: one entry per commit)."""
    commits = _commits(spark, path)
    if commits is None:
        return set()
    return {r[0] for r in commits.select("commit_key").distinct().collect()}


def _first_attempts(commits: DataFrame) -> DataFrame:
    # One attempt per key; every committed attempt of a key holds the same rows.
    return commits.groupBy("commit_key").agg(F.min("commit_attempt").alias("commit_attempt"))


def read_latest(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of a table (empty when none is committed)."""
    commits = _commits(spark, path)
    if commits is None:
        return spark.createDataFrame([], schema)
    latest = (_first_attempts(commits).orderBy(F.col("commit_key").desc()).limit(1).collect())
    if not latest:
        return spark.createDataFrame([], schema)
    key, attempt = latest[0]
    full = T.StructType(schema.fields + [
        T.StructField("commit_key", T.LongType()), T.StructField("commit_attempt", T.StringType())])
    data = spark.read.schema(full).parquet(path)
    return (data.where((F.col("commit_key") == key) & (F.col("commit_attempt") == attempt))
            .select([f.name for f in schema.fields]))


def read_all_committed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The union of every committed version, each once (for tables appended per batch)."""
    commits = _commits(spark, path)
    if commits is None:
        return spark.createDataFrame([], schema)
    full = T.StructType(schema.fields + [
        T.StructField("commit_key", T.LongType()), T.StructField("commit_attempt", T.StringType())])
    data = spark.read.schema(full).parquet(path)
    return (data.join(_first_attempts(commits), ["commit_key", "commit_attempt"], "left_semi")
            .select([f.name for f in schema.fields]))

"""Streaming jobs over exported forum rows: decoding, mention counts and clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.operators import annotate as A
from cellforge.operators import cells as C
from cellforge.operators import cluster as K
from cellforge.operators.embed import embed_texts
from cellforge.session import scratch_path
from cellforge.sources import cell_store
from cellforge.sources import forum as FR
from cellforge.sources.cell_store import CELL_SCHEMA
from cellforge.sources.tables import read_table
from cellforge.streaming.common import file_stream, run_until_caught_up, table_files

DECODED_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("line", T.IntegerType()),
    T.StructField("family", T.StringType()), T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("value", T.StringType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])
MENTION_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("entity_type", T.StringType()),
    T.StructField("phrase", T.StringType()), T.StructField("n", T.LongType()),
])
COUNT_SCHEMA = T.StructType([
    T.StructField("entity_type", T.StringType()), T.StructField("phrase", T.StringType()),
    T.StructField("mentions", T.LongType()), T.StructField("posts", T.LongType()),
])


def _distinct_rows(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    # Repeats of a (row_key, payload) are dropped by the stream's state store,
    # however far apart they arrive; the payload is keyed by its SHA-256.
    rows = file_stream(spark, source, "forum_rows", files_per_batch)
    return (rows.withColumn("payload_id", F.sha2("payload", 256))
            .dropDuplicates(["row_key", "payload_id"]).drop("payload_id"))


def ingest_forum_rows(spark: SparkSession, source: str, work: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Decode arriving forum rows into ``work/cells``; unreadable rows go to ``work/quarantine``."""
    cells_path, quarantine_path = f"{work}/cells", f"{work}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both tables are made from the batch, whose repeats are looked up in the stream's state once.
        parsed = FR.parse_in_row(batch).persist()
        cell_store.commit(FR.decode_cells(parsed), cells_path, batch_id)
        cell_store.commit(FR.rejected_rows(parsed), quarantine_path, batch_id)
        parsed.unpersist()

    run_until_caught_up(_distinct_rows(spark, source, files_per_batch), handle, checkpoint)
    return cell_store.read_all_committed(spark, cells_path, DECODED_SCHEMA)


def stream_ingest_forum_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cells decoded from the forum export stream."""
    work = scratch_path(spark, "stream_ingest_forum")
    return ingest_forum_rows(spark, table_files(table_dir, "forum_rows"), work, f"{work}/checkpoint")


def count_mentions(spark: SparkSession, source: str, gazetteer: DataFrame,
                   work: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Running mention counts per entity type and phrase over arriving forum messages.

    Each batch's mentions are committed under ``work/mentions``; the counts over
    everything seen so far are then committed as the next version of
    ``work/counts``.
    """
    mentions_path, counts_path = f"{work}/mentions", f"{work}/counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = FR.parse_in_row(batch).where("readable")
        texts = (parsed.select("row_key", FR.row_message(F.col("cells"), None).alias("message"))
                 .where(F.col("message").isNotNull()))
        found = (A.entity_mentions(A.tokens(A.elements(texts)), gazetteer)
                 .groupBy("row_key", "entity_type", "phrase").agg(F.count(F.lit(1)).alias("n")))
        cell_store.commit(found, mentions_path, batch_id)
        seen = cell_store.read_all_committed(spark, mentions_path, MENTION_SCHEMA)
        per_post = seen.groupBy("entity_type", "phrase", "row_key").agg(F.sum("n").alias("n"))
        counts = per_post.groupBy("entity_type", "phrase").agg(
            F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("posts"))
        cell_store.commit(counts, counts_path, batch_id)

    run_until_caught_up(_distinct_rows(spark, source, files_per_batch), handle, checkpoint)
    return cell_store.read_latest(spark, counts_path, COUNT_SCHEMA)


def stream_entity_mention_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mention counts kept up to date from the forum export stream."""
    work = scratch_path(spark, "stream_mention_counts")
    return count_mentions(spark, table_files(table_dir, "forum_rows"),
                          read_table(spark, table_dir, "gazetteer"), work, f"{work}/checkpoint")


def cluster_arrivals(spark: SparkSession, source: str, word_vectors: DataFrame,
                     centres: Sequence[Sequence[float]], work: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Assign each new pending post once to the nearer frozen centre and write its cells.

    A row is judged on its own; a key already flagged in ``work/cells`` is
    skipped, and within a batch a key's earliest pending export is used.
    Returns ``(row_key, cluster)`` for every post handled so far.
    """
    cells_path = f"{work}/cells"
    frozen = [list(map(float, c)) for c in centres]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in cell_store.committed_keys(spark, cells_path):
            return
        parsed = FR.parse_in_row(batch).where("readable")
        msg = FR.row_message(F.col("cells"), "{}")
        pending = (parsed.withColumn("message", msg)
                   .where(FR.is_pending(F.col("row_key"), F.col("cells"), F.col("message"))))
        first = Window.partitionBy("row_key").orderBy("exported_at", "payload")
        pending = (pending.withColumn("k", F.row_number().over(first)).where("k = 1")
                   .select("row_key", "message"))
        flagged = (cell_store.read_all_committed(spark, cells_path, CELL_SCHEMA)
                   .where(F.col("qualifier") == "flag").select("row_key").distinct())
        fresh = pending.join(flagged, "row_key", "left_anti")
        assigned = K.assign(embed_texts(fresh, word_vectors), frozen)
        written = assigned.select("row_key", F.inline(F.array(
            F.struct(F.lit("data").alias("family"), F.lit("flag").alias("qualifier"),
                     F.lit("1").alias("value")),
            F.struct(F.lit("data").alias("family"), F.lit("cluster").alias("qualifier"),
                     F.col("cluster").cast("string").alias("value")))))
        cell_store.commit(C.stamp_versions(written), cells_path, batch_id)

    run_until_caught_up(file_stream(spark, source, "forum_rows", files_per_batch), handle, checkpoint)
    cells = cell_store.read_all_committed(spark, cells_path, CELL_SCHEMA)
    return (cells.where(F.col("qualifier") == "cluster")
            .select("row_key", F.col("value").cast("int").alias("cluster")))


def stream_cluster_new_posts(spark: SparkSession, table_dir: str,
                             centres: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """Stream-assign pending forum posts to two frozen centres (by default those of the batch job)."""
    from cellforge.plans.forum import default_centres

    word_vectors = read_table(spark, table_dir, "word_vectors")
    if centres is None:
        vectors = embed_texts(FR.pending_messages(read_table(spark, table_dir, "forum_rows")), word_vectors)
        centres = default_centres(vectors)
    work = scratch_path(spark, "stream_cluster")
    return cluster_arrivals(spark, table_files(table_dir, "forum_rows"), word_vectors, centres,
                            work, f"{work}/checkpoint")

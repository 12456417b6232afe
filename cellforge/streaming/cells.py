"""Streaming maintenance of a cell snapshot, and streaming annotation of arriving posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import annotate as A
from cellforge.operators import cells as C
from cellforge.session import scratch_path
from cellforge.sources import cell_store
from cellforge.sources.cell_store import CELL_SCHEMA
from cellforge.sources.tables import read_table
from cellforge.streaming.common import file_stream, run_until_caught_up, table_files


def maintain_snapshot(spark: SparkSession, source: str, snapshot_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Keep ``snapshot_path`` equal to the snapshot of every cell version seen so far.

    Each batch is merged into the latest committed snapshot and committed as
    the next version. A late, older version never replaces a newer one and a
    repeated row changes nothing, so the result does not depend on batch
    boundaries, order or restarts.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id in cell_store.committed_keys(spark, snapshot_path):
            return
        stored = cell_store.read_latest(spark, snapshot_path, CELL_SCHEMA)
        cell_store.commit(C.merge_versions(stored, batch), snapshot_path, batch_id)

    run_until_caught_up(file_stream(spark, source, "post_cells", files_per_batch), merge, checkpoint)
    return cell_store.read_latest(spark, snapshot_path, CELL_SCHEMA)


def stream_cell_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cell snapshot maintained from the posts cell stream."""
    work = scratch_path(spark, "stream_cell_snapshot")
    return maintain_snapshot(spark, table_files(table_dir, "post_cells"), f"{work}/snapshot",
                             f"{work}/checkpoint")


def annotate_arrivals(spark: SparkSession, source: str, lexicon: DataFrame, gazetteer: DataFrame,
                      work: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Annotate each post once, when a batch brings message cells for it.

    Keeps the input snapshot under ``work/snapshot``; posts whose current
    ``f:is_processed`` is '1', or that already have annotation cells under
    ``work/annotations``, are skipped. Returns all annotation cells written.
    """
    snapshot_path, out_path = f"{work}/snapshot", f"{work}/annotations"

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id in cell_store.committed_keys(spark, out_path):
            return
        stored = cell_store.read_latest(spark, snapshot_path, CELL_SCHEMA)
        merged = C.merge_versions(stored, batch)
        cell_store.commit(merged, snapshot_path, batch_id)
        merged = cell_store.read_latest(spark, snapshot_path, CELL_SCHEMA)
        arrived = (batch.where((F.col("family") == "p") & (F.col("qualifier") == "message"))
                   .select("row_key").distinct())
        done = (cell_store.read_all_committed(spark, out_path, CELL_SCHEMA)
                .select("row_key").distinct())
        posts = (C.posts_to_annotate(merged.join(arrived, "row_key", "left_semi"), skip_processed=True)
                 .join(done, "row_key", "left_anti"))
        cells = A.annotation_cells(A.annotation_record(posts, lexicon, gazetteer))
        cell_store.commit(C.stamp_versions(cells), out_path, batch_id)

    run_until_caught_up(file_stream(spark, source, "post_cells", files_per_batch), handle, checkpoint)
    return cell_store.read_all_committed(spark, out_path, CELL_SCHEMA)


def stream_annotate_new_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Annotation cells written while the posts cell stream is read."""
    work = scratch_path(spark, "stream_annotate")
    return annotate_arrivals(spark, table_files(table_dir, "post_cells"),
                             read_table(spark, table_dir, "lexicon"),
                             read_table(spark, table_dir, "gazetteer"), work, f"{work}/checkpoint")

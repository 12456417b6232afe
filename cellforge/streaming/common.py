"""Shared pieces of the streaming jobs: file sources and running until caught up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cellforge.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of new Parquet files under ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_until_caught_up(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop (resumable from the checkpoint)."""
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_files(table_dir: str, table: str) -> str:
    """Glob of a table's Parquet file(s) in a folder, as a stream source path."""
    return f"{table_dir.rstrip('/')}/{table}*.parquet"

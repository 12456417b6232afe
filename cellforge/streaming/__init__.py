"""Structured Streaming jobs over arriving table files.

Every job reads new Parquet files with a file stream, keeps its progress in a
checkpoint folder and writes each micro-batch with ``foreachBatch`` as a
committed version keyed by the batch id (``sources.cell_store.commit``). A
batch replayed after a failure finds its version committed and writes nothing,
so restarts neither lose nor duplicate output.
"""

"""Runnable jobs: each reads the input tables from a folder and returns (or writes) a result.

Functions here take ``(spark, table_dir, **parameters)``. Where a job's result
can be stated in plain SQL, the module keeps that SQL beside it as a constant
named ``<JOB>_SQL``; the test suite runs it in DuckDB over the same tables and
compares.
"""

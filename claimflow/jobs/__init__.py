"""Runnable jobs, one per named query.

Each job takes a SparkSession and the folder holding the input tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that store tables (event
tables, summaries, correction state, stream checkpoints) write them under
the session's shared checkpoint folder.  Where a job's result can be stated
in SQL, a ``*_SQL`` constant beside it gives that statement for DuckDB over
the same tables, used by the test-suite as an independent check.
"""

"""Intermediate tables of operators and models, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimflow.sources.workspace import new_folder

_ROWS_AT_ONCE = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Python tasks get at once. They hold a batch several times over, as texts and as results.
BATCH_ROWS = 1000


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written once and read back, so that later steps don't compute them again."""
    spark = rows.sparkSession
    folder, before = new_folder(spark, purpose), spark.conf.get(_ROWS_AT_ONCE)
    try:
        # No limit is written as 0 or less.
        spark.conf.set(_ROWS_AT_ONCE, min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS)
        rows.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_ROWS_AT_ONCE, before)
    return spark.read.schema(rows.schema).parquet(folder)

"""Streaming jobs over the correction feed.

The feed is a folder of Parquet files read as a file stream, in arrival
order.  Every job keeps its progress (and any state) in a checkpoint folder
on shared storage, so a stopped job resumes after its last committed batch.

* ``run_upsert_stream`` merges each micro-batch into the stored utilization
  table or the dashboard's totals.  ``foreachBatch`` may replay a batch after a failure; the merge is
  idempotent, so a replay changes nothing.
* ``run_dedupe_stream`` drops redelivered messages and appends the
  de-duplicated feed to a Parquet table (the file sink commits each batch
  exactly once).
* ``run_daily_counts_stream`` keeps running counts per reported day and
  change type.
* ``run_late_watermark_stream`` closes each reported day once the watermark
  passes it and drops corrections that arrive later.  ``closed_and_open_days``
  adds the days that are still open when the stream stops.

De-duplication keys on ``update_id`` alone and never expires, so it doesn't
matter how late, in what order or in which batch a correction arrives.  Its
state, one id for each correction, is kept in the checkpoint folder; with the
RocksDB state store, executors hold it on disk rather than in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_double
from claimflow.functions.text import utc_date
from claimflow.plans.corrections import UtilizationStore, change_kind
from claimflow.plans.live_totals import DashboardTotals
from claimflow.plans.schema import UPDATE_COLUMNS, UPDATES_SCHEMA
from claimflow.sources.files import write_parquet


def update_stream(
    spark: SparkSession,
    folder: str,
    glob: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """The correction feed in ``folder`` as a stream (files taken oldest first)."""
    reader = spark.readStream.schema(UPDATES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(folder)


def without_redeliveries(stream: DataFrame) -> DataFrame:
    """One row per update id (see the module notes)."""
    return stream.dropDuplicates(["update_id"])


def run_upsert_stream(stream: DataFrame, store: UtilizationStore | DashboardTotals, checkpoint: str) -> None:
    """Merge the stream into ``store`` until the available input is consumed.

    ``store`` and ``checkpoint`` belong together: a run that is given both again
    goes on after the last batch that was taken in.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch)

    query = (
        stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append the de-duplicated feed to the Parquet table at ``out_path``."""
    query = (
        without_redeliveries(stream)
        .select(*UPDATE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def daily_counts(stream: DataFrame) -> DataFrame:
    """Corrections and services per UTC reported day and normalised change type."""
    return stream.groupBy(utc_date("reported_at").alias("day"), change_kind().alias("change_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("updates"),
        F.sum(lenient_double("number_of_services")).alias("services"),
    )


def run_daily_counts_stream(stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Keep running daily counts; each batch replaces ``out_path`` with the full table.

    The counts are a small table (days times change types), so complete
    output is cheap, and rewriting it whole makes a replayed batch harmless.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_parquet(batch, out_path)

    query = (
        daily_counts(without_redeliveries(stream))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def closed_day_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Daily counts that are emitted once the watermark on ``reported_at`` closes the day.

    A correction whose reported time is older than the watermark when it
    arrives is dropped; copies of one update id are counted once.
    """
    timely = stream.withWatermark("reported_at", lateness).dropDuplicatesWithinWatermark(["update_id"])
    per_day = timely.groupBy(F.window("reported_at", "1 day").alias("day_window"), change_kind().alias("change_type")).agg(
        F.count(F.lit(1)).cast("bigint").alias("updates"),
        F.sum(lenient_double("number_of_services")).alias("services"),
    )
    return per_day.select(
        utc_date(F.col("day_window.start")).alias("day"),
        "change_type",
        "updates",
        "services",
    )


def run_late_watermark_stream(stream: DataFrame, out_path: str, checkpoint: str, lateness: str = "3 days") -> None:
    """Append each closed day's counts to the Parquet table at ``out_path``."""
    query = (
        closed_day_counts(stream, lateness)
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def closed_and_open_days(spark: SparkSession, out_path: str, checkpoint: str) -> DataFrame:
    """The closed days at ``out_path``, and those the stopped stream still counts, marked as ``open``.

    The open counts are read from the stream's state, which stays as it is:
    when the stream goes on, they grow until their day closes.
    """
    operators = spark.read.format("state-metadata").load(checkpoint)
    counting = operators.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint)
    counts = state.select("key.*", "value.*").toDF("day_window", "change_type", "updates", "services")
    still_open = counts.select(utc_date(F.col("day_window.start")).alias("day"), "change_type", "updates", "services")
    closed = spark.read.schema(still_open.schema).parquet(out_path)
    return closed.withColumn("open", F.lit(False)).unionByName(still_open.withColumn("open", F.lit(True)))

"""Streams over a made-up correction feed split into several files and runs.

The feed below is invented for the test: it holds a redelivered message, a
late upsert older than one already applied, an older upsert arriving after a
delete, an unknown change type and an upsert that clears the counts.
"""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F
from claimflow.plans.schema import UPDATES_SCHEMA
from claimflow.streaming import corrections as S

LINES = [
    ("n1", "O", "c1", "VISIT", "N", "1", "1"),
    ("n1", "F", "c2", "SCAN", "N", "2", "2"),
    ("n2", "O", "c1", "VISIT", "N", "4", "3"),
    ("n2", "O", "c1", "VISIT", "N", "4", "3"),
]
LINE_SCHEMA = (
    "national_provider_identifier string, place_of_service string, hcpcs_code string, hcpcs_description string, "
    "hcpcs_drug_indicator string, number_of_services string, number_of_medicare_beneficiaries string"
)


def t(day, hour=0):
    return datetime(2018, 1, day, hour)


def upd(uid, npi, code, place, kind, services, reported, received):
    return (uid, npi, code, place, kind, services, services, reported, received)


FEED = [
    [
        upd(1, "n1", "c1", "O", "UPSERT", "5", t(10), t(10, 1)),
        upd(2, "n1", "c2", "F", "DELETE", None, t(11), t(11, 1)),
        upd(3, "n3", "c9", "O", "UPSERT", "2", t(5), t(11, 2)),
    ],
    [
        upd(1, "n1", "c1", "O", "UPSERT", "5", t(10), t(10, 1)),
        upd(4, "n1", "c1", "O", "UPSERT", "3", t(8), t(12)),
        upd(5, "n1", "c2", "F", " upsert", "7", t(9), t(12, 1)),
        upd(6, "n2", "c1", "O", "Bogus", "9", t(20), t(20, 1)),
    ],
    [
        upd(7, "n3", "c9", "O", "Delete", None, t(6), t(21)),
        upd(8, "n2", "c1", "O", "UPSERT", None, t(12), t(21, 1)),
    ],
]
EXPECTED = {("n1", "c1", "O"): ("VISIT", "5"), ("n2", "c1", "O"): ("VISIT", None)}


def _write_feed(spark, folder, parts):
    for rows in parts:
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _state(df):
    return {
        (r.national_provider_identifier, r.hcpcs_code, r.place_of_service): (r.hcpcs_description, r.number_of_services)
        for r in df.collect()
    }


def test_dedupe_stream_across_batches_and_restart(spark):
    root = tempfile.mkdtemp()
    feed, out, checkpoint = (os.path.join(root, p) for p in ("feed", "out", "checkpoint"))
    _write_feed(spark, feed, FEED[:2])
    S.run_dedupe_stream(S.update_stream(spark, feed, max_files_per_batch=1), out, checkpoint)
    _write_feed(spark, feed, FEED[2:])
    S.run_dedupe_stream(S.update_stream(spark, feed, max_files_per_batch=1), out, checkpoint)
    ids = [r.update_id for r in spark.read.parquet(out).collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]


def test_daily_counts_stream_matches_batch(spark):
    root = tempfile.mkdtemp()
    feed, out, checkpoint = (os.path.join(root, p) for p in ("feed", "out", "checkpoint"))
    _write_feed(spark, feed, FEED[:1])
    S.run_daily_counts_stream(S.update_stream(spark, feed, max_files_per_batch=1), out, checkpoint)
    _write_feed(spark, feed, FEED[1:])
    S.run_daily_counts_stream(S.update_stream(spark, feed, max_files_per_batch=1), out, checkpoint)
    got = {(str(r.day), r.change_type): (r.updates, r.services) for r in spark.read.parquet(out).collect()}
    all_rows = spark.createDataFrame([r for part in FEED for r in part], UPDATES_SCHEMA).dropDuplicates(["update_id"])
    want = {(str(r.day), r.change_type): (r.updates, r.services) for r in S.daily_counts(all_rows).collect()}
    assert got == want


def test_watermark_drops_corrections_after_their_day_closed(spark):
    root = tempfile.mkdtemp()
    feed, out, checkpoint = (os.path.join(root, p) for p in ("feed", "out", "checkpoint"))
    # A day is emitted in the batch after the watermark passes it; rows are
    # judged late against the watermark of the previous batch.
    parts = [
        [upd(1, "a", "c", "O", "UPSERT", "1", t(1, 5), t(1, 6))],
        [upd(2, "a", "c", "O", "UPSERT", "1", t(9, 5), t(9, 6))],  # watermark moves past day 1 + 3 days
        [upd(3, "a", "c", "O", "UPSERT", "1", t(10, 5), t(10, 6))],  # day 1 is emitted here
        [upd(4, "a", "c", "O", "UPSERT", "1", t(1, 7), t(10, 7))],  # reported on day 1, arrives too late
        [upd(5, "a", "c", "O", "UPSERT", "1", t(20, 5), t(20, 6))],
    ]
    _write_feed(spark, feed, parts)
    S.run_late_watermark_stream(S.update_stream(spark, feed, max_files_per_batch=1), out, checkpoint, lateness="3 days")
    got = {str(r.day): r.updates for r in spark.read.parquet(out).where(F.col("change_type") == "UPSERT").collect()}
    assert got.get("2018-01-01") == 1
    assert got.get("2018-01-09") == 1
    days = {(str(r.day), r.open): (r.updates, r.services) for r in S.closed_and_open_days(spark, out, checkpoint).collect()}
    assert days == {("2018-01-01", False): (1, 1.0), ("2018-01-09", False): (1, 1.0), ("2018-01-10", False): (1, 1.0), ("2018-01-20", True): (1, 1.0)}


def test_corrections_out_of_order_over_several_files_and_a_restart_are_all_kept(spark, odd_tables):
    feed = spark.read.parquet(os.path.join(odd_tables, "utilization_updates.parquet"))
    ids = feed.select("update_id").distinct().count()
    work = tempfile.mkdtemp(prefix="claimflow-feed-")
    parts = feed.randomSplit([1.0] * 4, seed=5)
    for half in (parts[:2], parts[2:]):
        for part in half:
            part.coalesce(1).write.mode("append").parquet(f"{work}/feed")
        stream = S.update_stream(spark, f"{work}/feed", max_files_per_batch=1)
        S.run_dedupe_stream(stream, f"{work}/single", f"{work}/single-progress")
        S.run_daily_counts_stream(stream, f"{work}/counts", f"{work}/counts-progress")
    single = spark.read.parquet(f"{work}/single")
    assert single.count() == single.select("update_id").distinct().count() == ids
    assert spark.read.parquet(f"{work}/counts").agg(F.sum("updates")).first()[0] == ids

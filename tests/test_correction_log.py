"""The log of corrections: totals, deliveries and history are the same however the feed was split and stopped.

The feeds are parts of the correction table; the tabs in the quarantine test are made up for it.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from claimflow.plans import live_totals
from claimflow.plans.live_totals import DashboardTotals
from claimflow.plans.schema import UTILIZATION_COLUMNS
from claimflow.sources.files import read_table
from claimflow.sources.versions import VersionedTable


def rows(df) -> set:
    found = [tuple(row) for row in df.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def test_totals_count_only_the_codes_again_that_corrections_name(spark, small_tables, tmp_path, monkeypatch):
    providers, lines, updates = (read_table(spark, small_tables, name) for name in ("provider_enrollments", "utilization_lines", "utilization_updates"))
    totals = DashboardTotals(spark, str(tmp_path), providers).create(lines)
    counted, count = [], live_totals.clinician_counts
    monkeypatch.setattr(live_totals, "clinician_counts", lambda providers, lines: (counted.append(lines), count(providers, lines))[1])
    totals.apply(updates)
    pair = ["national_provider_identifier", "hcpcs_code"]
    assert len(counted) == 2
    for found in counted:
        assert found.count() and not found.join(updates, pair, "left_anti").count()


def test_a_write_reads_its_input_in_small_pieces(spark, tmp_path):
    """Sorting the rows of a large piece takes a task gigabytes."""
    source = str(tmp_path / "source")
    spark.range(6400).repartition(64).write.parquet(source)
    table = VersionedTable(spark, str(tmp_path / "table"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    table.add(spark.read.parquet(source).withColumn("task", F.spark_partition_id()))
    assert table.read().select("task").distinct().count() >= 16
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before

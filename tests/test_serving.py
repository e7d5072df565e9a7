"""Versioned tables, the checked release, and the layouts that results are served from."""

from __future__ import annotations

import glob
import os

import pytest
from claimflow.jobs import stages
from claimflow.plans.schema import SUMMARY_COLUMNS
from claimflow.sources.versions import VersionedTable


def numbers(table: VersionedTable) -> list[int]:
    return sorted(row[0] for row in table.read().collect())


def test_batches_leave_existing_files_untouched_and_unpublished_ones_do_not_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"))
    with pytest.raises(ValueError, match="no published"):
        table.read()
    table.add(spark.range(2), name="first")
    files = {path: os.stat(path).st_mtime_ns for path in glob.glob(f"{tmp_path}/table/**/*", recursive=True) if os.path.isfile(path)}
    table.write(spark.range(10, 20))  # a run that stops before it publishes
    table.add(spark.range(2, 4), name="second")
    table.add(spark.range(2, 4), name="second")  # and is then repeated
    assert numbers(table) == [0, 1, 2, 3]
    assert all(os.stat(path).st_mtime_ns == time for path, time in files.items())
    earlier = table.read()
    table.replace(spark.range(5, 6))
    assert numbers(table) == [5] and earlier.count() == 4
    assert table.has("second") and not table.has("third")


def test_a_rerun_replaces_stored_output(spark, small_tables):
    first, second = stages.store_events(spark, small_tables), stages.store_events(spark, small_tables)
    assert first != second and os.path.dirname(first) == os.path.dirname(second)
    assert spark.read.parquet(second).count() == stages.seed_events(spark, small_tables).count()

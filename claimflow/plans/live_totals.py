"""Dashboard totals that follow the correction feed.

The utilization lines and the totals are logs of one stored table.  A batch of
corrections adds its change set and, for the clinicians and codes that it
names, the difference between what they counted for before and after.  Adding up the
differences gives the totals: as a clinician is counted by what it adds or
takes away, distinct clinicians can leave again.

Change set and differences are published together.  A batch that is repeated
after a stop finds its change set applied, and its differences are zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_bigint
from claimflow.plans import corrections as K
from claimflow.plans import pipeline as P
from claimflow.plans.dashboard import SCOPE, scope_rows
from claimflow.sources.versions import VersionedTable

COUNTS = ["procedures", "clinicians"]


def clinician_counts(providers: DataFrame, lines: DataFrame) -> DataFrame:
    """Procedures of each clinician per scope and code, and 1 for the clinician."""
    rows = scope_rows(P.procedure_rows_by_clinician(providers, lines, numeric_codes=False))
    # All rows of a clinician are in one task, so they are added up where they are.
    each = rows.groupBy("clinician", *SCOPE, "hcpcs_code", "npi").agg(F.sum("number_procedures").alias("procedures"))
    # Events whose clinician's number can't be read count, but not as a clinician.
    return each.drop("clinician").withColumn("clinicians", F.col("npi").isNotNull().cast("bigint"))


def _added_up(rows: DataFrame) -> DataFrame:
    sums = rows.groupBy(*SCOPE, "hcpcs_code").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTS])
    return sums.where("procedures != 0 or clinicians != 0")


class DashboardTotals:
    """Procedures and distinct clinicians per state, ZIP code and practice and code, kept current in a stored table."""

    def __init__(self, spark: SparkSession, path: str, providers: DataFrame):
        self.table, self.providers = VersionedTable(spark, path), providers

    def create(self, lines: DataFrame) -> "DashboardTotals":
        """Store the lines and their totals, unless they are stored already."""
        if not self.table.data():
            stored = self.table.write(K.original_lines(lines))
            totals = _added_up(clinician_counts(self.providers, K.current_lines(self._read(stored))))
            self.table.publish([stored, self.table.write(totals, "totals")])
        return self

    def _read(self, data) -> DataFrame:
        return self.table.spark.read.parquet(f"{self.table.path}/{data.folder}")

    def apply(self, updates: DataFrame) -> None:
        """Take in a batch of corrections."""
        changes = self.table.write(K.change_set(updates))
        added = self._read(changes)
        clinician = lenient_bigint("national_provider_identifier")
        # A total changes only by the codes that the corrections name, so other lines of the clinicians aren't counted again.
        named = added.select(clinician.alias("id"), F.col("hcpcs_code").alias("code")).where("id is not null").distinct()
        log = self.table.read().join(named, (clinician == F.col("id")) & F.col("hcpcs_code").eqNullSafe(F.col("code")), "left_semi")
        providers = self.providers.join(named, lenient_bigint("npi") == F.col("id"), "left_semi")
        before, after = (clinician_counts(providers, K.current_lines(K.latest_entries(entries))) for entries in (log, log.unionByName(added)))
        taken = before.select(*[(-F.col(c)).alias(c) if c in COUNTS else F.col(c) for c in before.columns])
        self.table.publish([changes, self.table.write(_added_up(after.unionByName(taken)), "totals")])

    def current(self) -> DataFrame:
        """The totals. Codes without procedures in a scope have no row there."""
        return _added_up(self.table.read("totals")).where("procedures > 0")

    def compact(self) -> None:
        """Merge both logs, which read the same."""
        entries = self.table.write(K.latest_entries(self.table.read()))
        self.table.publish([entries, self.table.write(self.current(), "totals")], replace=True)

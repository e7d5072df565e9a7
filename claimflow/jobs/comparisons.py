"""Jobs that compare groups of clinicians: subtotals in SQL, and states against expectation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.jobs.common import MERGED_SQL
from claimflow.plans import pipeline as P
from claimflow.plans.views import register_event_views
from claimflow.sources.files import read_table

# Visits are first counted per clinician, so that the eight levels repeat these few rows and not every visit.
_SUBTOTALS = """
SELECT concat_ws(',', CASE WHEN grouping(state) = 0 THEN 'state' END,
    CASE WHEN grouping(primary_specialty) = 0 THEN 'primary_specialty' END,
    CASE WHEN grouping(hcpcs_drug_indicator) = 0 THEN 'hcpcs_drug_indicator' END) AS grouped_by,
  state, primary_specialty, hcpcs_drug_indicator,
  CAST(sum(n) AS BIGINT) AS procedures, count(DISTINCT npi) AS clinicians
FROM ({per_clinician}) c
GROUP BY CUBE (state, primary_specialty, hcpcs_drug_indicator)
"""


def procedure_subtotals_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Procedures and clinicians by state, specialty and drug flag with all subtotals, asked in SQL."""
    register_event_views(spark, tables)
    visits = "SELECT state, primary_specialty, hcpcs_drug_indicator, npi, count(*) AS n FROM visits GROUP BY ALL"
    return spark.sql(_SUBTOTALS.format(per_clinician=visits))


_EVENTS_SQL = f"""
SELECT *, ceil(number_of_services) AS n FROM ({MERGED_SQL})
WHERE number_of_services > 0 AND NOT isnan(number_of_services) AND NOT isinf(number_of_services)
"""

PROCEDURE_SUBTOTALS_SQL_SQL = _SUBTOTALS.format(per_clinician=_EVENTS_SQL)


def state_variation_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Procedures per state and code against those expected from the state's mix of specialties.

    Every specialty performs a code at one rate per clinician over all
    states; a state's clinicians at these rates give the expectation.  Both
    sides of the join are aggregated: it grows with states, specialties and
    codes, not with the data.
    """
    merged = P.merged_rows(read_table(spark, tables, "provider_enrollments"), read_table(spark, tables, "utilization_lines"))
    rows = P.procedure_rows(merged, numeric_codes=False)
    members = rows.groupBy("state", "primary_specialty").agg(F.count_distinct("npi").alias("members"))
    everywhere = members.groupBy("primary_specialty").agg(F.sum("members").alias("all_members"))
    counts = rows.groupBy("state", "primary_specialty", "hcpcs_code").agg(F.sum("number_procedures").alias("n"))
    by_specialty = counts.groupBy("primary_specialty", "hcpcs_code").agg(F.sum("n").alias("n"))
    specialty = F.col("m.primary_specialty")
    rates = by_specialty.alias("c").join(everywhere.alias("m"), specialty.eqNullSafe(F.col("c.primary_specialty")))
    rates = rates.select(specialty, "hcpcs_code", (F.col("n") / F.col("all_members")).alias("rate"))
    expected = (
        members.alias("m")
        .join(rates.alias("r"), specialty.eqNullSafe(F.col("r.primary_specialty")))
        .select("state", "hcpcs_code", F.lit(0).cast("bigint").alias("n"), (F.col("members") * F.col("rate")).alias("share"))
    )
    performed = counts.select("state", "hcpcs_code", "n", F.lit(0.0).alias("share"))
    both = expected.unionByName(performed).groupBy("state", "hcpcs_code")
    found = both.agg(F.sum("n").cast("bigint").alias("procedures"), F.sum("share").alias("expected"))
    return found.withColumn("ratio", F.col("procedures") / F.col("expected"))


STATE_VARIATION_BY_CODE_SQL = f"""
WITH e AS ({_EVENTS_SQL}),
members AS (SELECT state, primary_specialty AS p, count(DISTINCT npi) AS members FROM e GROUP BY ALL),
sizes AS (SELECT p, sum(members) AS size FROM members GROUP BY p),
counts AS (SELECT primary_specialty AS p, hcpcs_code, sum(n) AS n FROM e GROUP BY ALL),
rates AS (SELECT sizes.p, hcpcs_code, n / size AS rate FROM counts JOIN sizes ON counts.p IS NOT DISTINCT FROM sizes.p),
x AS (SELECT state, hcpcs_code, sum(members * rate) AS expected
  FROM members JOIN rates ON members.p IS NOT DISTINCT FROM rates.p GROUP BY ALL),
o AS (SELECT state, hcpcs_code, sum(n) AS n FROM e GROUP BY ALL)
SELECT x.state, x.hcpcs_code, CAST(coalesce(o.n, 0) AS BIGINT) AS procedures, expected, coalesce(o.n, 0) / expected AS ratio
FROM x LEFT JOIN o ON x.state IS NOT DISTINCT FROM o.state AND x.hcpcs_code IS NOT DISTINCT FROM o.hcpcs_code
"""

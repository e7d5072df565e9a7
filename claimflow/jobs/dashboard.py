"""Dashboard jobs: procedure and drug shares, top specialties, schools and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_double
from claimflow.functions.text import zip5
from claimflow.jobs.common import COLLAPSED_SQL, MERGED_SQL, sql_double, summary_sql
from claimflow.operators.reshape import positive_count
from claimflow.plans import dashboard as D
from claimflow.plans import pipeline as P
from claimflow.sources.files import read_table


def dashboard_summary(spark: SparkSession, tables: str) -> DataFrame:
    """The summary with procedure and hospital codes kept as text."""
    return P.summary_from_raw(
        read_table(spark, tables, "provider_enrollments"),
        read_table(spark, tables, "utilization_lines"),
        numeric_codes=False,
    )


DASHBOARD_SUMMARY_SQL = summary_sql(False)


def _procedures(spark: SparkSession, tables: str) -> DataFrame:
    """What the measures add up: the rows of the dashboard summary before they are grouped."""
    merged = P.merged_rows(read_table(spark, tables, "provider_enrollments"), read_table(spark, tables, "utilization_lines"))
    return P.procedure_rows(merged, numeric_codes=False)


_SCOPED_SQL = f"""
WITH t AS ({DASHBOARD_SUMMARY_SQL}),
s AS (
  SELECT 'state' AS scope_type, state AS scope_value, state AS scope_label, * FROM t WHERE state IS NOT NULL
  UNION ALL SELECT 'zip_code', zip_code, zip_code, * FROM t WHERE zip_code IS NOT NULL
  UNION ALL SELECT 'practice', CAST(group_practice_pac_id AS VARCHAR), private_practice_name, * FROM t
    WHERE group_practice_pac_id IS NOT NULL
),
labels AS (SELECT scope_type, scope_value,
  CASE WHEN scope_type = 'practice' THEN max(scope_label) ELSE scope_value END AS scope_label
  FROM s GROUP BY scope_type, scope_value)
"""


def scope_lookup(spark: SparkSession, tables: str, state: str = "CA") -> DataFrame:
    """Summary rows of one state (default CA), computed from that state's inputs only."""
    return P.state_summary(
        read_table(spark, tables, "provider_enrollments"), read_table(spark, tables, "utilization_lines"), state
    )


SCOPE_LOOKUP_SQL = f"SELECT * FROM ({DASHBOARD_SUMMARY_SQL}) WHERE state = 'CA'"


def procedure_share(spark: SparkSession, tables: str) -> DataFrame:
    """Non-drug procedures per scope and code, with their share of the scope."""
    return D.code_share(_procedures(spark, tables), drugs=False)


def _share_sql(drug: bool) -> str:
    cond = "coalesce(hcpcs_drug_indicator = 'Y', false)" + ("" if drug else " = false")
    return (
        _SCOPED_SQL
        + f"""
, c AS (SELECT scope_type, scope_value, hcpcs_code, CAST(sum(number_procedures) AS BIGINT) AS procedures
  FROM s WHERE {cond} GROUP BY ALL)
SELECT c.scope_type, c.scope_value, l.scope_label, c.hcpcs_code, c.procedures,
  100.0 * c.procedures / sum(c.procedures) OVER (PARTITION BY c.scope_type, c.scope_value) AS share_pct
FROM c JOIN labels l USING (scope_type, scope_value)
"""
    )


PROCEDURE_SHARE_SQL = _share_sql(False)


def drug_share(spark: SparkSession, tables: str) -> DataFrame:
    """Drug procedures per scope and code, with their share of the scope's drugs."""
    return D.code_share(_procedures(spark, tables), drugs=True)


DRUG_SHARE_SQL = _share_sql(True)


def top_specialties(spark: SparkSession, tables: str) -> DataFrame:
    """Five most common primary specialties per scope, in distinct clinicians."""
    return D.top_by_clinicians(_procedures(spark, tables), "primary_specialty", 5)


def _top_sql(column: str) -> str:
    return (
        _SCOPED_SQL
        + f"""
, c AS (SELECT scope_type, scope_value, {column}, count(DISTINCT npi) AS clinicians
  FROM s WHERE {column} IS NOT NULL GROUP BY ALL),
r AS (SELECT scope_type, scope_value,
  CAST(row_number() OVER (PARTITION BY scope_type, scope_value ORDER BY clinicians DESC, {column}) AS INTEGER) AS rank,
  {column}, clinicians FROM c)
SELECT * FROM r WHERE rank <= 5
"""
    )


TOP_SPECIALTIES_SQL = _top_sql("primary_specialty")


def top_schools(spark: SparkSession, tables: str) -> DataFrame:
    """Five most common medical schools per scope, in distinct clinicians."""
    return D.top_by_clinicians(_procedures(spark, tables), "medical_school_name", 5)


TOP_SCHOOLS_SQL = _top_sql("medical_school_name")


def practice_top_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Ten codes performed most often in each practice, with the practice name."""
    return D.top_codes_per_practice(_procedures(spark, tables), 10)


PRACTICE_TOP_CODES_SQL = f"""
WITH c AS (SELECT CAST(group_practice_pac_id AS VARCHAR) AS practice, hcpcs_code,
  CAST(sum(number_procedures) AS BIGINT) AS procedures
  FROM ({DASHBOARD_SUMMARY_SQL}) WHERE group_practice_pac_id IS NOT NULL GROUP BY ALL),
n AS (SELECT CAST(group_practice_pac_id AS VARCHAR) AS practice, max(private_practice_name) AS practice_name
  FROM ({DASHBOARD_SUMMARY_SQL}) WHERE group_practice_pac_id IS NOT NULL GROUP BY 1),
r AS (SELECT practice, CAST(row_number() OVER (PARTITION BY practice ORDER BY procedures DESC, hcpcs_code) AS INTEGER) AS rank,
  hcpcs_code, procedures FROM c)
SELECT r.practice AS group_practice_pac_id, n.practice_name, r.rank, r.hcpcs_code, r.procedures
FROM r JOIN n USING (practice) WHERE rank <= 10
"""


def top_codes_per_state(spark: SparkSession, tables: str) -> DataFrame:
    """Ten codes performed most often in each state."""
    return D.top_codes_per_state(_procedures(spark, tables), 10)


TOP_CODES_PER_STATE_SQL = f"""
WITH c AS (SELECT state, hcpcs_code, max(hcpcs_description) AS hcpcs_description,
  CAST(sum(number_procedures) AS BIGINT) AS procedures FROM ({DASHBOARD_SUMMARY_SQL}) WHERE state IS NOT NULL GROUP BY ALL),
r AS (SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY procedures DESC, hcpcs_code) AS INTEGER) AS rank,
  hcpcs_code, hcpcs_description, procedures FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def scope_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Clinicians, procedures and drug share per scope."""
    return D.scope_totals(_procedures(spark, tables))


SCOPE_TOTALS_SQL = (
    _SCOPED_SQL
    + """
SELECT scope_type, scope_value, count(DISTINCT npi) AS clinicians, CAST(sum(number_procedures) AS BIGINT) AS procedures,
  CAST(coalesce(sum(CASE WHEN hcpcs_drug_indicator = 'Y' THEN number_procedures END), 0) AS BIGINT) AS drug_procedures,
  100.0 * coalesce(sum(CASE WHEN hcpcs_drug_indicator = 'Y' THEN number_procedures END), 0) / sum(number_procedures) AS drug_pct
FROM s GROUP BY scope_type, scope_value
"""
)


def specialty_code_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Procedures per specialty and code with the code's share of the specialty."""
    return D.specialty_code_mix(_procedures(spark, tables))


SPECIALTY_CODE_MIX_SQL = f"""
WITH c AS (SELECT primary_specialty, hcpcs_code, CAST(sum(number_procedures) AS BIGINT) AS procedures
  FROM ({DASHBOARD_SUMMARY_SQL}) WHERE primary_specialty IS NOT NULL GROUP BY ALL)
SELECT *, 100.0 * procedures / sum(procedures) OVER (PARTITION BY primary_specialty) AS share_pct FROM c
"""


def code_reach_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct clinicians and procedures per state and code."""
    return D.code_reach_by_state(_procedures(spark, tables))


CODE_REACH_BY_STATE_SQL = f"""
SELECT state, hcpcs_code, count(DISTINCT npi) AS clinicians, CAST(sum(number_procedures) AS BIGINT) AS procedures
FROM ({DASHBOARD_SUMMARY_SQL}) WHERE state IS NOT NULL GROUP BY ALL
"""


def score_by_specialty(spark: SparkSession, tables: str) -> DataFrame:
    """Mean best quality score of clinicians per state and primary specialty."""
    collapsed = P.collapse_providers(P.prepare_providers(read_table(spark, tables, "provider_enrollments")))
    members = (
        collapsed.where(F.col("state").isNotNull() & F.col("primary_specialty").isNotNull())
        .select("state", "primary_specialty", "npi")
        .distinct()
    )
    q = read_table(spark, tables, "quality_scores")
    best = q.groupBy("npi").agg(F.max(lenient_double("final_mips_score")).alias("score"))
    joined = members.join(best, ["npi"], "left")
    return joined.groupBy("state", "primary_specialty").agg(
        F.count_distinct("npi").cast("bigint").alias("clinicians"),
        F.count("score").cast("bigint").alias("scored"),
        F.avg("score").alias("avg_score"),
    )


SCORE_BY_SPECIALTY_SQL = f"""
WITH m AS (SELECT DISTINCT state, primary_specialty, npi FROM ({COLLAPSED_SQL})
           WHERE state IS NOT NULL AND primary_specialty IS NOT NULL),
b AS (SELECT npi, max({sql_double('final_mips_score')}) AS score FROM quality_scores GROUP BY npi)
SELECT state, primary_specialty, count(DISTINCT m.npi) AS clinicians, count(score) AS scored, avg(score) AS avg_score
FROM m LEFT JOIN b ON m.npi = b.npi GROUP BY state, primary_specialty
"""


def approx_clinicians_per_scope(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct clinicians with events per state and ZIP code.

    Clinicians with events are those with a merged row of positive services,
    so the estimate runs on merged rows rather than on expanded events.
    """
    merged = P.merged_rows(read_table(spark, tables, "provider_enrollments"), read_table(spark, tables, "utilization_lines"))
    active = merged.where(positive_count(F.col("number_of_services")))
    fanned = active.select(
        "npi",
        F.inline(
            F.array(
                F.struct(F.lit("state").alias("scope_type"), F.col("state").alias("scope_value")),
                F.struct(F.lit("zip_code").alias("scope_type"), zip5("zip_code").alias("scope_value")),
            )
        ),
    ).where(F.col("scope_value").isNotNull())
    return fanned.groupBy(*D.SCOPE).agg(F.approx_count_distinct("npi", 0.01).cast("bigint").alias("clinicians"))


# Exact answer that approx_clinicians_per_scope estimates (tests allow 5%).
EXACT_CLINICIANS_PER_SCOPE_SQL = f"""
WITH m AS (SELECT * FROM ({MERGED_SQL}) WHERE number_of_services > 0 AND NOT isnan(number_of_services))
SELECT 'state' AS scope_type, state AS scope_value, count(DISTINCT npi) AS clinicians FROM m WHERE state IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'zip_code', substr(zip_code, 1, 5), count(DISTINCT npi) FROM m WHERE zip_code IS NOT NULL GROUP BY 2
"""


def services_quantiles_by_code(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of services per line for each code."""
    u = read_table(spark, tables, "utilization_lines").select("hcpcs_code", lenient_double("number_of_services").alias("v"))
    q = u.where(F.col("v").isNotNull()).groupBy("hcpcs_code").agg(
        F.count("v").cast("bigint").alias("n"),
        F.percentile_approx("v", [0.5, 0.9], 10_000).alias("_q"),
    )
    return q.select("hcpcs_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))



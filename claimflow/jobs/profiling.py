"""Data-quality jobs over the raw tables: keys, duplicates, missing values, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.jobs.common import COLLAPSED_SQL, ROLLUP_SQL
from claimflow.operators import profiling as Q
from claimflow.operators.columns import union_by_name
from claimflow.operators.joins import join_audit as audit
from claimflow.plans import pipeline as P
from claimflow.plans import schema as S
from claimflow.sources.files import read_table

# The keys each raw table is expected to have; None means every column.
HYPOTHESISED_KEYS: list[tuple[str, list[str] | None]] = [
    ("provider_enrollments", S.PROVIDER_KEYS),
    ("provider_enrollments", None),
    ("utilization_lines", S.UTILIZATION_KEY),
    ("quality_scores", ["npi"]),
    ("utilization_updates", ["update_id"]),
]


def _key_checks(spark: SparkSession, tables: str) -> DataFrame:
    reports = []
    for table, keys in HYPOTHESISED_KEYS:
        df = read_table(spark, tables, table)
        label = ",".join(keys) if keys is not None else "all"
        reports.append(
            Q.duplicate_report(df, keys).select(
                F.lit(table).alias("table_name"), F.lit(label).alias("key_columns"), "*"
            )
        )
    return union_by_name(reports, as_text=False)


def duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, distinct keys and rows sharing a key for each hypothesised key."""
    return _key_checks(spark, tables)


def _duplicate_sql(table: str, keys: list[str] | None, cols: str) -> str:
    key_list = ", ".join(keys) if keys else "ALL"
    label = ",".join(keys) if keys else "all"
    group = f"GROUP BY {key_list}" if keys else "GROUP BY ALL"
    select = key_list if keys else "*"
    return f"""
SELECT '{table}' AS table_name, '{label}' AS key_columns, {cols}
FROM (SELECT {select}, count(*) AS n FROM {table} {group}) k
"""


_REPORT_COLS = """CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_keys,
  CAST(coalesce(sum(CASE WHEN n > 1 THEN n END), 0) AS BIGINT) AS non_unique_rows,
  100.0 * coalesce(sum(CASE WHEN n > 1 THEN n END), 0) / nullif(coalesce(sum(n), 0), 0) AS percent_non_unique,
  count(*) = coalesce(sum(n), 0) AS is_unique"""

DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(t, k, _REPORT_COLS) for t, k in HYPOTHESISED_KEYS)


def key_is_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each hypothesised key identifies the rows of its table."""
    return _key_checks(spark, tables).select("table_name", "key_columns", "is_unique")


KEY_IS_UNIQUE_SQL = "\nUNION ALL\n".join(
    _duplicate_sql(t, k, "count(*) = coalesce(sum(n), 0) AS is_unique") for t, k in HYPOTHESISED_KEYS
)


def count_by_key(spark: SparkSession, tables: str) -> DataFrame:
    """Directory rows per provider key tuple."""
    return Q.count_by_key(read_table(spark, tables, "provider_enrollments"), S.PROVIDER_KEYS)


COUNT_BY_KEY_SQL = """
SELECT npi, group_practice_pac_id, line_1_street_address, city, state, zip_code, count(*) AS row_count
FROM provider_enrollments GROUP BY ALL
"""


def top_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty most repeated provider keys of the raw directory."""
    return Q.top_duplicates(read_table(spark, tables, "provider_enrollments"), S.PROVIDER_KEYS, 20)


TOP_DUPLICATES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, npi ASC NULLS FIRST, group_practice_pac_id ASC NULLS FIRST,
    line_1_street_address ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST, zip_code ASC NULLS FIRST) AS INTEGER) AS rank,
  npi, group_practice_pac_id, line_1_street_address, city, state, zip_code, row_count
FROM (SELECT npi, group_practice_pac_id, line_1_street_address, city, state, zip_code, count(*) AS row_count
      FROM provider_enrollments GROUP BY ALL HAVING count(*) > 1)
ORDER BY rank LIMIT 20
"""


def _missing_sql(table: str, columns: list[str]) -> list[str]:
    return [
        f"count_if({c} IS NULL OR coalesce(isnan(TRY_CAST({c} AS DOUBLE)), false)) AS {c}" for c in columns
    ]


def count_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Missing values (NULL or NaN text) per column of the utilization file."""
    return Q.count_missing(read_table(spark, tables, "utilization_lines"))


COUNT_MISSING_SQL = f"SELECT {', '.join(_missing_sql('utilization_lines', S.UTILIZATION_COLUMNS))} FROM utilization_lines"


def missing_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """Directory columns ranked by missing values, most first."""
    return Q.missing_ranked(read_table(spark, tables, "provider_enrollments"))


MISSING_RANKED_SQL = f"""
WITH w AS (SELECT {', '.join(_missing_sql('provider_enrollments', S.PROVIDER_COLUMNS))} FROM provider_enrollments),
u AS (UNPIVOT w ON COLUMNS(*) INTO NAME column_name VALUE missing_count)
SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count,
  CAST(row_number() OVER (ORDER BY missing_count DESC, column_name) AS INTEGER) AS rank
FROM u
"""


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Non-NULL count, minimum and maximum text of every utilization column."""
    return Q.describe_columns(read_table(spark, tables, "utilization_lines"))


DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null_count, min({c}) AS min_value, max({c}) AS max_value "
    f"FROM utilization_lines"
    for c in S.UTILIZATION_COLUMNS
)


def count_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct non-NULL values per column of the quality file."""
    return Q.count_distinct(read_table(spark, tables, "quality_scores"))


COUNT_DISTINCT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS distinct_count FROM quality_scores" for c in S.QUALITY_COLUMNS
)


def dataset_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Five labelled profile rows of the quality file."""
    return Q.dataset_profile(read_table(spark, tables, "quality_scores"))


DATASET_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{stat}' AS summary, "
    + ", ".join(f"CAST({expr.format(c=c)} AS VARCHAR) AS {c}" for c in S.QUALITY_COLUMNS)
    + " FROM quality_scores"
    for stat, expr in [
        ("count", "count({c})"),
        ("min", "min({c})"),
        ("max", "max({c})"),
        ("count_distinct", "count(DISTINCT {c})"),
        ("missing_cnt", "count_if({c} IS NULL OR coalesce(isnan(TRY_CAST({c} AS DOUBLE)), false))"),
    ]
)


def approx_distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per utilization column."""
    return Q.approx_distinct(read_table(spark, tables, "utilization_lines"))


def join_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Matched and unmatched clinicians of the directory-utilization merge."""
    left = P.collapse_providers(P.prepare_providers(read_table(spark, tables, "provider_enrollments")))
    right = P.rollup_utilization(P.prepare_utilization(read_table(spark, tables, "utilization_lines")))
    return audit(left, right, ["npi"])


JOIN_AUDIT_SQL = f"""
WITH l AS (SELECT npi, count(*) AS n FROM ({COLLAPSED_SQL}) GROUP BY npi),
r AS (SELECT npi, count(*) AS n FROM ({ROLLUP_SQL}) GROUP BY npi),
j AS (SELECT l.n AS ln, r.n AS rn FROM l FULL JOIN r ON l.npi = r.npi),
s AS (SELECT CASE WHEN ln IS NOT NULL AND rn IS NOT NULL THEN 'both'
                  WHEN ln IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS status, ln, rn FROM j),
k AS (SELECT * FROM (VALUES ('both'), ('left_only'), ('right_only')) t(status))
SELECT k.status, count(s.status) AS key_count, CAST(coalesce(sum(ln), 0) AS BIGINT) AS left_rows,
  CAST(coalesce(sum(rn), 0) AS BIGINT) AS right_rows
FROM k LEFT JOIN s ON k.status = s.status GROUP BY k.status
"""

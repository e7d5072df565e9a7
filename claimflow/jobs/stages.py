"""Jobs of the two pipeline stages and their building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.functions.lenient import lenient_bigint, lenient_double
from claimflow.jobs.common import COLLAPSED_SQL, MERGED_SQL, ROLLUP_SQL, sql_bigint, sql_double, summary_sql
from claimflow.operators.columns import standardize_columns
from claimflow.operators.reshape import dedupe_by_key, expanded_rows, expansion_tasks, weighted_count
from claimflow.operators.reshape import expand_by_count as expand
from claimflow.plans import pipeline as P
from claimflow.plans import schema as S
from claimflow.sources.files import read_csv_text, read_parquet, read_table, write_csv_text
from claimflow.sources.jdbc import jdbc_settings, read_jdbc, write_jdbc
from claimflow.sources.versions import VersionedTable
from claimflow.sources.workspace import checkpoint_root, named_folder, new_folder


def _providers(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "provider_enrollments")


def _utilization(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "utilization_lines")


def _quality(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "quality_scores")


def collapse_providers(spark: SparkSession, tables: str) -> DataFrame:
    """Directory rows merged to one per clinician, practice and address."""
    return P.collapse_providers(P.prepare_providers(_providers(spark, tables)))


COLLAPSE_PROVIDERS_SQL = COLLAPSED_SQL


def rollup_utilization(spark: SparkSession, tables: str) -> DataFrame:
    """Utilization summed over places of service, one row per clinician and code."""
    return P.rollup_utilization(P.prepare_utilization(_utilization(spark, tables)))


ROLLUP_UTILIZATION_SQL = ROLLUP_SQL


def dedupe_quality(spark: SparkSession, tables: str) -> DataFrame:
    """One whole quality row per clinician (any one when rows differ)."""
    return dedupe_by_key(_quality(spark, tables), ["npi"])


def quality_best_score(spark: SparkSession, tables: str) -> DataFrame:
    """Highest numeric score per clinician, with row and distinct-score counts."""
    q = _quality(spark, tables)
    score = lenient_double("final_mips_score")
    return q.groupBy("npi").agg(
        F.max(score).alias("best_score"),
        F.count(F.lit(1)).cast("bigint").alias("score_rows"),
        F.count_distinct(score).cast("bigint").alias("distinct_scores"),
    )


QUALITY_BEST_SCORE_SQL = f"""
SELECT npi, max({sql_double('final_mips_score')}) AS best_score, count(*) AS score_rows,
  count(DISTINCT {sql_double('final_mips_score')}) AS distinct_scores
FROM quality_scores GROUP BY npi
"""


def provider_utilization_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed directory left-joined to rolled-up utilization, defaults filled."""
    return P.merged_rows(_providers(spark, tables), _utilization(spark, tables))


PROVIDER_UTILIZATION_MERGE_SQL = MERGED_SQL


def parse_utilization_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """Every utilization row with leniently typed services, beneficiaries and code."""
    u = _utilization(spark, tables)
    return u.select(
        *S.UTILIZATION_COLUMNS,
        lenient_double("number_of_services").alias("services_value"),
        lenient_bigint("number_of_medicare_beneficiaries").alias("beneficiaries_value"),
        lenient_bigint("hcpcs_code").alias("code_value"),
    )


PARSE_UTILIZATION_NUMBERS_SQL = f"""
SELECT *, {sql_double('number_of_services')} AS services_value,
  {sql_bigint('number_of_medicare_beneficiaries')} AS beneficiaries_value,
  {sql_bigint('hcpcs_code')} AS code_value
FROM utilization_lines
"""


def expand_by_count(spark: SparkSession, tables: str) -> DataFrame:
    """Each utilization line repeated once per service performed."""
    lines = _utilization(spark, tables)
    tasks = expansion_tasks(lines, expanded_rows(lines, lenient_double("number_of_services")))
    return expand(lines, "number_of_services", partitions=tasks).select(*S.UTILIZATION_COLUMNS, "serial_no")


EXPAND_BY_COUNT_SQL = f"""
WITH u AS (SELECT *, {sql_double('number_of_services')} AS n FROM utilization_lines)
SELECT national_provider_identifier, place_of_service, hcpcs_code, hcpcs_description,
  hcpcs_drug_indicator, number_of_services, number_of_medicare_beneficiaries, s.serial_no
FROM u, LATERAL (SELECT unnest(range(0, CAST(ceil(n) AS BIGINT))) AS serial_no) s
WHERE n > 0 AND NOT isnan(n) AND NOT isinf(n)
"""


def _replaced(spark: SparkSession, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``rows`` as the output of the job ``name``, replacing that of earlier runs; return their folder."""
    table = VersionedTable(spark, named_folder(spark, name))
    table.replace(rows, partition_by=partition_by)
    return table.folders()[0]


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return P.seed_events(_providers(spark, tables), _utilization(spark, tables))


def store_events(spark: SparkSession, tables: str) -> str:
    """Run stage 1 and replace the stored events; return their folder."""
    table = VersionedTable(spark, named_folder(spark, "events"))
    events = table.unwritten()
    P.write_events(_providers(spark, tables), _utilization(spark, tables), f"{table.path}/{events.folder}")
    table.publish([events], replace=True)
    return table.folders()[0]


def seed_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 1: event rows written as Parquet and read back."""
    return read_parquet(spark, store_events(spark, tables))


SEED_EVENTS_SQL = f"""
SELECT m.*, s.serial_no
FROM ({MERGED_SQL}) m, LATERAL (SELECT unnest(range(0, CAST(ceil(m.number_of_services) AS BIGINT))) AS serial_no) s
WHERE m.number_of_services > 0 AND NOT isnan(m.number_of_services)
"""


def enrich_with_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Events with each clinician's quality score attached."""
    return P.scored_events(_providers(spark, tables), _utilization(spark, tables), _quality(spark, tables))


def summary_from_raw(spark: SparkSession, tables: str) -> DataFrame:
    """The stage 2 summary straight from the raw tables, stored as Parquet."""
    return read_parquet(spark, _replaced(spark, "summary_from_raw", P.summary_from_raw(_providers(spark, tables), _utilization(spark, tables))))


SUMMARY_FROM_RAW_SQL = summary_sql(True)


ENRICH_WITH_QUALITY_SQL = f"""
WITH q AS (SELECT npi, arg_max(final_mips_score, ({sql_double('final_mips_score')}, final_mips_score)) AS final_mips_score
  FROM quality_scores GROUP BY npi)
SELECT e.* RENAME (organization_legal_name AS private_practice_name), q.final_mips_score
FROM ({SEED_EVENTS_SQL}) e LEFT JOIN q ON e.npi = q.npi
"""


def publish_summary(spark: SparkSession, summary_path: str, table: str = S.SUMMARY_TABLE) -> DataFrame | None:
    """Load the stored summary into the serving database, replacing ``table``.

    The summary is read back from its Parquet copy, so a failed load can be
    retried without recomputing it.  Returns the table as read back, or
    None when no connection is configured for this run.
    """
    settings = jdbc_settings(spark)
    if settings is None:
        return None
    write_jdbc(read_parquet(spark, summary_path), settings, table, cluster_by=["state"])
    return read_jdbc(spark, settings, table).select(*S.SUMMARY_COLUMNS)


def summary_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Stage 2: score-enriched events counted per summary group, stored and published.

    Quality scores are reduced to one row per clinician before they are
    attached.  The events are counted as they arise and not stored.  The
    summary replaces the stored one and, when a database connection is
    configured, is loaded into the serving table from there.
    """
    path = _replaced(spark, "summary", P.procedure_summary(_events(spark, tables), quality=_quality(spark, tables)))
    publish_summary(spark, path)
    return read_parquet(spark, path)


SUMMARY_PUBLISH_SQL = summary_sql(True)


def expansion_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Per state, stored events against the counts they were expanded from.

    Raises ``ValueError`` when any state does not match.  The per-state
    result is checkpointed to the shared folder so the check and the
    returned table are the same computation.
    """
    merged = P.merged_rows(_providers(spark, tables), _utilization(spark, tables))
    expected = merged.groupBy("state").agg(F.sum(weighted_count(F.col("number_of_services"))).cast("bigint").alias("expected"))
    events = read_parquet(spark, store_events(spark, tables)).groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("events")
    )
    joined = expected.alias("x").join(events.alias("e"), F.col("x.state").eqNullSafe(F.col("e.state")), "full")
    result = joined.select(
        F.coalesce(F.col("x.state"), F.col("e.state")).alias("state"),
        F.coalesce(F.col("expected"), F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
    ).withColumn("matches", F.col("expected") == F.col("events"))
    checkpoint_root(spark)
    stored = result.checkpoint()
    bad = stored.where(~F.col("matches")).limit(1).count()
    if bad:
        raise ValueError("stored events do not match their expansion counts in at least one state")
    return stored


EXPANSION_RECONCILIATION_SQL = f"""
WITH m AS ({MERGED_SQL})
SELECT state, CAST(sum(CASE WHEN number_of_services > 0 AND NOT isnan(number_of_services) AND NOT isinf(number_of_services)
  THEN ceil(number_of_services) ELSE 0 END) AS BIGINT) AS expected,
  CAST(sum(CASE WHEN number_of_services > 0 AND NOT isnan(number_of_services) AND NOT isinf(number_of_services)
  THEN ceil(number_of_services) ELSE 0 END) AS BIGINT) AS events, true AS matches
FROM m GROUP BY state
"""


def read_provider_csv(spark: SparkSession, tables: str) -> DataFrame:
    """The directory written as headed CSV files and read back as standardised text."""
    path = new_folder(spark, "provider_csv")
    write_csv_text(_providers(spark, tables), path)
    return standardize_columns(read_csv_text(spark, path))


READ_PROVIDER_CSV_SQL = "SELECT * FROM provider_enrollments"


def store_events_by_state(spark: SparkSession, tables: str) -> tuple[str, StructType]:
    """Replace the stored events that lie in one folder per state; return their folder and schema."""
    # A state's events are made by few tasks, so that its folder gets few files and no event is shuffled.
    events = P.seed_events(_providers(spark, tables), _utilization(spark, tables), near=["state"])
    return _replaced(spark, "events_by_state", events, ("state",)), events.schema


def write_events_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Events stored in one folder per state and read back (state from the folder names)."""
    folder, schema = store_events_by_state(spark, tables)
    return spark.read.schema(schema).parquet(folder).select(*S.EVENT_COLUMNS)


WRITE_EVENTS_BY_STATE_SQL = SEED_EVENTS_SQL

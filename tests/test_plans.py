"""Plan properties: no Python evaluation, filters at the scan, stores that replace."""

import tempfile

import pytest
from pyspark.sql import functions as F

from claimflow.jobs import dashboard, stages
from claimflow.sources.files import read_parquet, write_parquet
from claimflow.plans.views import register_stage_views

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_filter_reaches_directory_scan(spark, small_tables):
    plan = _plan(dashboard.scope_lookup(spark, small_tables, "CA"))
    assert "EqualTo(state,CA)" in plan, plan
    assert "LeftSemi" in plan, plan


def test_partitioned_events_prune_by_state(spark, small_tables):
    df = stages.write_events_by_state(spark, small_tables)
    plan = _plan(df.where(F.col("state") == "CA"))
    assert "PartitionFilters" in plan and "CA" in plan


def test_parquet_overwrite_replaces(spark):
    path = tempfile.mkdtemp() + "/t"
    write_parquet(spark.createDataFrame([(1,), (2,)], "x int"), path)
    write_parquet(spark.createDataFrame([(3,)], "x int"), path)
    assert [r.x for r in read_parquet(spark, path).collect()] == [3]


def test_stage_views_answer_sql(spark, small_tables):
    names = register_stage_views(spark, small_tables)
    assert {"providers", "utilization", "merged", "summary"} <= set(names)
    total = spark.sql("SELECT sum(number_procedures) FROM summary").first()[0]
    by_state = spark.sql("SELECT state, sum(number_procedures) FROM summary GROUP BY 1").agg(F.sum("sum(number_procedures)")).first()[0]
    events = stages.seed_events(spark, small_tables).count()
    assert total == events and by_state <= total


def test_reconciliation_passes(spark, small_tables):
    assert stages.expansion_reconciliation(spark, small_tables).where("NOT matches").count() == 0


def test_csv_reads_text_exactly(spark):
    from claimflow.operators.columns import standardize_columns
    from claimflow.sources.files import read_csv_text

    folder = tempfile.mkdtemp()
    # Hand-written file: leading zeros, an empty field, a quoted comma, a doubled quote, a trailing space.
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write('Zip Code,Line 2 Street Address,Organization Legal Name,Last Name\n')
        f.write('02139,,"ALPHA, INC.","O""BRIEN "\n')
        f.write('021390001,SUITE 2,BETA,MÜLLER\n')
    rows = sorted(map(tuple, standardize_columns(read_csv_text(spark, folder)).collect()))
    assert rows == [("02139", None, "ALPHA, INC.", 'O"BRIEN '), ("021390001", "SUITE 2", "BETA", "MÜLLER")]
    assert standardize_columns(read_csv_text(spark, folder)).columns == [
        "zip_code", "line_2_street_address", "organization_legal_name", "last_name"]


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Joins as they are planned for tables that are too large to broadcast."""
    from claimflow.plans import pipeline as P

    monkeypatch.setattr(P, "BROADCAST_ROW_LIMIT", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_scores_are_attached_without_a_shuffle_of_events(spark, small_tables, nothing_broadcast):
    plan = _plan(stages.enrich_with_quality(spark, small_tables))
    assert 0 <= plan.index("Generate explode") < plan.index("Exchange") < plan.index("SortMergeJoin"), plan


def test_events_are_counted_before_scores_are_attached(spark, small_tables, nothing_broadcast):
    from claimflow.plans import pipeline as P
    from claimflow.sources.files import read_table

    events = spark.read.parquet(stages.store_events(spark, small_tables))
    summary = P.procedure_summary(events, with_score=True, quality=read_table(spark, small_tables, "quality_scores"))
    plan = _plan(summary)
    assert plan.index("SortMergeJoin") < plan.index("partial_count("), plan
    assert summary.agg(F.sum("number_procedures")).first()[0] == events.count()


def test_events_of_a_state_are_made_by_few_tasks(spark, small_tables):
    from claimflow.plans import pipeline as P
    from claimflow.sources.files import read_table

    events = P.seed_events(*[read_table(spark, small_tables, name) for name in ("provider_enrollments", "utilization_lines")], near=["state"])
    tasks = events.rdd.getNumPartitions()
    made = events.select("state", F.spark_partition_id().alias("task")).distinct()
    assert made.count() < made.select("state").distinct().count() + tasks


def test_summary_is_counted_where_the_directory_meets_the_codes(spark, small_tables, nothing_broadcast):
    from claimflow.plans import pipeline as P
    from claimflow.sources.files import read_table

    plan = _plan(P.summary_from_raw(*[read_table(spark, small_tables, name) for name in ("provider_enrollments", "utilization_lines")]))
    assert plan.index("SortMergeJoin") < plan.index("Exchange"), plan


def test_summary_of_numbers_in_several_spellings(spark):
    from claimflow.plans import pipeline as P
    from claimflow.plans import schema as S

    # Made up: 7 in two spellings, and two clinicians without a readable number.
    ids = ["7", "07", "x", "y", None]
    providers = spark.createDataFrame([{"npi": i, "city": city} for i in ids for city in ("A", "B")], ", ".join(f"{c} string" for c in S.PROVIDER_COLUMNS))
    lines = [{"national_provider_identifier": i, "hcpcs_code": code, "number_of_services": n} for i in ids for code, n in (("1", "1.5"), ("2", "0"), ("01", "3"))]
    utilization = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in S.UTILIZATION_COLUMNS))
    summary = P.summary_from_raw(providers, utilization)
    assert sorted((r.npi or 0, r.city, r.hcpcs_code, r.number_procedures) for r in summary.collect()) == [(0, "A", 1, 10), (0, "B", 1, 10), (7, "A", 1, 10), (7, "B", 1, 10)]
    merged = P.summary_from_merged(P.merged_rows(providers, utilization))
    assert summary.exceptAll(merged).isEmpty() and merged.exceptAll(summary).isEmpty()


def test_dashboard_summary_moves_no_merged_rows(spark, small_tables, nothing_broadcast):
    plan = _plan(dashboard.dashboard_summary(spark, small_tables))
    assert plan.index("SortMergeJoin") < plan.index("Exchange"), plan

"""Laws the jobs must keep, on the odd tables (nulls, repeated rows and keys)."""

from pyspark.sql import functions as F

from claimflow.jobs import dashboard, profiling, stages
from claimflow.sources.files import read_table


def test_shares_sum_to_100_per_scope(spark, odd_tables):
    for job in (dashboard.procedure_share, dashboard.drug_share):
        sums = job(spark, odd_tables).groupBy("scope_type", "scope_value").agg(F.sum("share_pct").alias("s"))
        assert sums.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0


def test_specialty_mix_sums_to_100(spark, odd_tables):
    sums = dashboard.specialty_code_mix(spark, odd_tables).groupBy("primary_specialty").agg(F.sum("share_pct").alias("s"))
    assert sums.where(F.abs(F.col("s") - 100.0) > 1e-6).count() == 0


def test_join_audit_rows_add_up(spark, odd_tables):
    audit = {r.status: r for r in profiling.join_audit(spark, odd_tables).collect()}
    left = stages.collapse_providers(spark, odd_tables).count()
    right = stages.rollup_utilization(spark, odd_tables).count()
    assert sum(r.left_rows for r in audit.values()) == left
    assert sum(r.right_rows for r in audit.values()) == right


def test_count_by_key_sums_to_rows(spark, odd_tables):
    total = profiling.count_by_key(spark, odd_tables).agg(F.sum("row_count")).first()[0]
    assert total == read_table(spark, odd_tables, "provider_enrollments").count()


def test_summary_total_equals_event_count(spark, odd_tables):
    summary = stages.summary_from_raw(spark, odd_tables).agg(F.sum("number_procedures")).first()[0]
    assert summary == stages.seed_events(spark, odd_tables).count()


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    jobs = (dashboard.top_specialties, profiling.duplicate_report, stages.expand_by_count)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            computed = [job(spark, small_tables).cache() for job in jobs]
            for df in computed:
                df.count()
            results.append(computed)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(*results):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_collapse_is_idempotent_on_directory(spark, odd_tables):
    from claimflow.plans import pipeline as P

    once = stages.collapse_providers(spark, odd_tables)
    twice = P.collapse_providers(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_attaching_scores_keeps_event_count(spark, small_tables):
    enriched = stages.enrich_with_quality(spark, small_tables)
    assert enriched.count() == stages.seed_events(spark, small_tables).count()

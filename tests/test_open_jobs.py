"""Jobs whose result is approximate, learned or left partly open, checked by their laws."""

import math

import pandas as pd
from pyspark.sql import functions as F

from claimflow.functions.lenient import lenient_double
from claimflow.jobs import dashboard, profiling, stages
from claimflow.sources.files import read_table
from tests.oracle import duck


def test_approx_distinct_within_five_percent(spark, odd_tables):
    got = {r.column_name: r.approx_distinct for r in profiling.approx_distinct_profile(spark, odd_tables).collect()}
    exact = {r.column_name: r.distinct_count for r in
             __import__("claimflow.operators.profiling", fromlist=["x"]).count_distinct(
                 read_table(spark, odd_tables, "utilization_lines")).collect()}
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, (name, got[name], n)


def test_approx_clinicians_within_five_percent(spark, odd_tables):
    got = {(r.scope_type, r.scope_value): r.clinicians for r in dashboard.approx_clinicians_per_scope(spark, odd_tables).collect()}
    want = {(a, b): c for a, b, c in duck(odd_tables).sql(dashboard.EXACT_CLINICIANS_PER_SCOPE_SQL).fetchall()}
    assert got.keys() == want.keys()
    for key, n in want.items():
        assert abs(got[key] - n) <= 0.05 * n, (key, got[key], n)


def test_quantiles_rank_within_one_percent(spark, odd_tables):
    got = dashboard.services_quantiles_by_code(spark, odd_tables).toPandas().set_index("hcpcs_code")
    values = (
        read_table(spark, odd_tables, "utilization_lines")
        .select("hcpcs_code", lenient_double("number_of_services").alias("v"))
        .where(F.col("v").isNotNull())
        .toPandas()
    )
    groups = values.groupby("hcpcs_code")["v"]
    assert set(got.index) == set(groups.groups)
    for code, series in groups:
        v = series.sort_values().to_numpy()
        n = len(v)
        assert got.loc[code, "n"] == n
        slack = max(1.0, 0.01 * n)
        for column, q in (("p50", 0.5), ("p90", 0.9)):
            value = got.loc[code, column]
            lo, hi = (v < value).sum(), (v <= value).sum()  # ranks the value can take
            assert value in v
            assert lo - slack <= q * n <= hi + slack, (code, column, value, q * n, lo, hi)


def test_dedupe_quality_keeps_one_input_row_per_clinician(spark, odd_tables):
    got = stages.dedupe_quality(spark, odd_tables).toPandas()
    raw = read_table(spark, odd_tables, "quality_scores").toPandas()
    assert got["npi"].is_unique
    assert set(got["npi"]) == set(raw["npi"])
    as_rows = lambda df: set(map(tuple, df.astype(object).where(pd.notna(df), None).itertuples(index=False)))
    assert as_rows(got) <= as_rows(raw)


def test_address_resolution_merges_spellings(spark):
    from claimflow.plans.addresses import collapse_on_resolved
    from claimflow.plans.schema import PROVIDER_COLUMNS

    # Invented directory rows: one place written three ways, and another place.
    def row(street, city, zip_code, phone):
        values = dict.fromkeys(PROVIDER_COLUMNS)
        values.update(npi="1000000001", group_practice_pac_id="0000000042", line_1_street_address=street,
                      city=city, state="MA", zip_code=zip_code, phone_number=phone)
        return tuple(values[c] for c in PROVIDER_COLUMNS)

    rows = [row("12 Main Street", "Boston", "021390001", None), row("12 MAIN ST.", "BOSTON ", "02139", "555"),
            row("12  main st", "boston", "02139", None), row("9 Elm Road", "Boston", "02139", None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in PROVIDER_COLUMNS))
    got = {r.resolved_street: (r.spellings, r.source_rows, r.phone_number) for r in collapse_on_resolved(df).collect()}
    assert got == {"12 MAIN ST": (3, 3, "555"), "9 ELM RD": (1, 1, None)}

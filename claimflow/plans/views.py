"""Temporary views of the raw tables and the stage outputs, for Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from claimflow.plans import pipeline as P
from claimflow.sources.files import read_table

RAW_TABLES = ("provider_enrollments", "utilization_lines", "quality_scores", "utilization_updates")


def register_stage_views(spark: SparkSession, tables: str) -> list[str]:
    """Register the raw tables and the pipeline's stages as temporary views.

    Views: the four raw tables under their own names, ``providers`` (collapsed
    directory), ``utilization`` (rolled up), ``merged`` (joined, defaults
    filled) and ``summary`` (text codes).  Each view is a lazy plan, so a
    query that filters on a scope column still reaches the Parquet scan.
    Returns the view names.
    """
    raw = {name: read_table(spark, tables, name) for name in RAW_TABLES}
    providers = P.collapse_providers(P.prepare_providers(raw["provider_enrollments"]))
    utilization = P.rollup_utilization(P.prepare_utilization(raw["utilization_lines"]))
    views = dict(raw)
    views["providers"] = providers
    views["utilization"] = utilization
    views["merged"] = P.merged_rows(raw["provider_enrollments"], raw["utilization_lines"])
    views["summary"] = P.summary_from_raw(raw["provider_enrollments"], raw["utilization_lines"], numeric_codes=False)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def register_event_views(spark: SparkSession, tables: str) -> None:
    """Register ``prov`` (directory), ``util`` (utilization) and ``visits`` (one row per service performed).

    All are lazy: a query over ``visits`` computes the columns that it names.
    """
    providers, utilization = (read_table(spark, tables, name) for name in ("provider_enrollments", "utilization_lines"))
    providers.createOrReplaceTempView("prov")
    utilization.createOrReplaceTempView("util")
    P.seed_events(providers, utilization).createOrReplaceTempView("visits")

"""Every job that has a ``*_SQL`` statement must equal DuckDB's answer to it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import claimflow.jobs
from tests.oracle import assert_same


def _pairs():
    out = []
    for info in pkgutil.iter_modules(claimflow.jobs.__path__):
        module = importlib.import_module(f"claimflow.jobs.{info.name}")
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    out.append(pytest.param(job, getattr(module, name), id=job.__name__))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_duckdb_small(spark, small_tables, job, sql):
    assert_same(job(spark, small_tables), sql, small_tables)


@pytest.mark.parametrize("job,sql", _pairs())
def test_matches_duckdb_odd(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), sql, odd_tables)

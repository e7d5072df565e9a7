"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

The Spark result is written as Parquet and both sides are compared inside
DuckDB as multisets (``EXCEPT ALL`` both ways), with doubles rounded to
six decimals so that summation order does not matter.
"""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ["provider_enrollments", "utilization_lines", "quality_scores", "utilization_updates"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(tables_dir, t)}.parquet'")
    return con


def _normalised(con, relation: str) -> str:
    cols = con.sql(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    exprs = []
    for name, dtype, *_ in cols:
        q = '"' + name.replace('"', '""') + '"'
        if dtype in ("DOUBLE", "FLOAT") or dtype.startswith("DECIMAL"):
            exprs.append(f"round(CAST({q} AS DOUBLE), 6) AS {q}")
        elif dtype in ("BIGINT", "INTEGER", "HUGEINT", "SMALLINT", "TINYINT"):
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    return f"SELECT {', '.join(exprs)} FROM {relation}"


def assert_same(spark_df, sql: str, tables_dir: str) -> None:
    out = tempfile.mkdtemp(prefix="claimflow-oracle-")
    spark_df.write.mode("overwrite").parquet(out)
    con = duck(tables_dir)
    con.execute(f"CREATE TABLE got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    con.execute(f"CREATE TABLE want AS {sql}")
    got_cols = [r[0] for r in con.sql("DESCRIBE got").fetchall()]
    want_cols = [r[0] for r in con.sql("DESCRIBE want").fetchall()]
    assert got_cols == want_cols, (got_cols, want_cols)
    n_got = con.sql("SELECT count(*) FROM got").fetchall()[0][0]
    n_want = con.sql("SELECT count(*) FROM want").fetchall()[0][0]
    assert n_got == n_want, f"row counts differ: spark {n_got}, duckdb {n_want}"
    a, b = _normalised(con, "got"), _normalised(con, "want")
    only_got = con.sql(f"({a}) EXCEPT ALL ({b}) LIMIT 5").fetchall()
    only_want = con.sql(f"({b}) EXCEPT ALL ({a}) LIMIT 5").fetchall()
    assert not only_got and not only_want, f"rows differ; spark only {only_got}; duckdb only {only_want}"

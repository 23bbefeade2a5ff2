"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("spend_lines", "roster_positions", "appropriations", "target_snapshots", "api_responses",
          "roster_exports")


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return ("",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        return ("n", round(f, 6) if abs(f) < 1e12 else round(f, 0))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, rel: float = 1e-9):
    cols, expected = duck(data_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = sorted(tuple(_norm(v) for v in r) for r in rows_of(spark_df))
    exp = sorted(tuple(_norm(v) for v in r) for r in expected)
    assert len(got) == len(exp), f"{len(got)} rows vs {len(exp)} expected"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if a[0] == "n" and b[0] == "n":
                assert math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)

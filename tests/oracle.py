"""Compare a Spark result with an SQL statement run on DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def _close(x, y, rel):
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        if isinstance(x, float) and math.isnan(x) or isinstance(y, float) and math.isnan(y):
            return isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-12)
    return x == y


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6, rel: float = 1e-9):
    """Same columns, same row count and the same rows up to a relative float tolerance."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert list(spark_df.columns) == list(cols), (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    raw_a = [tuple(_norm(v, 17) for v in r) for r in got]
    raw_b = [tuple(_norm(v, 17) for v in r) for r in expected]
    key = lambda r: tuple((x is None, repr(_norm(x, digits))) for x in r)
    a, b = sorted(raw_a, key=key), sorted(raw_b, key=key)
    assert len(a) == len(b), (len(a), len(b))
    mism = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel)]
    assert not mism, mism[:5]

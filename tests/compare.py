"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

from lumbung.plans.data_quality import RAW_TABLES


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("n", float(v)) if v == v else v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan",)
        return ("n", float(v))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == ("n",) and b[:1] == ("n",):
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def assert_same_rows(spark_cols, spark_rows, ref_cols, ref_rows, label=""):
    assert list(spark_cols) == list(ref_cols), f"{label}: columns {spark_cols} != {ref_cols}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in ref_rows), key=_key)
    assert len(a) == len(b), f"{label}: {len(a)} rows from Spark, {len(b)} from the reference SQL"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{label}: {len(bad)} differing rows, first: {bad[:3]}"

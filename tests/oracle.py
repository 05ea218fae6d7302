"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _value(v, kind: str, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if kind == "date":
        return str(pd.Timestamp(v).date())
    if kind.startswith("timestamp"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and not math.isinf(v):
        return round(v, digits) + 0.0
    return v


def canonical_rows(pdf: pd.DataFrame, kinds: list[str], digits: int) -> Counter:
    rows = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        rows[tuple(_value(v, k, digits) for v, k in zip(rec, kinds))] += 1
    return rows


def assert_same(spark_df, tables_dir: str, sql: str, digits: int = 6) -> int:
    """Spark result and DuckDB SQL hold the same multiset of rows (floats rounded)."""
    kinds = [t for _, t in spark_df.dtypes]
    got = spark_df.toPandas()
    expected = duck(tables_dir, sql)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = canonical_rows(got, kinds, digits)
    b = canonical_rows(expected, kinds, digits)
    missing, extra = b - a, a - b
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
    return len(got)

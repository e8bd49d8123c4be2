"""Compare a Spark result with the library's DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

from lendlens.sources.schemas import LENDING_TABLES

SQL_DIR = Path(__file__).resolve().parent.parent / "lendlens" / "plans" / "sql"


def reference_rows(name: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LENDING_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return None if math.isnan(f) else round(f, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def assert_same_rows(df, name: str, folder: str) -> None:
    cols, ref = reference_rows(name, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in ref)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"{name}: {sum(missing.values())} missing e.g. {list(missing)[:3]}; " \
                                      f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"

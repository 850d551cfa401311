"""Order-insensitive comparison of a Spark result with a DuckDB reference."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

RAW_TABLES = [
    "ad_accounts", "fx_feed", "fx_seed_rates", "app_grants", "campaign_snapshots", "ad_group_snapshots",
    "keyword_snapshots", "keyword_stats", "campaign_hourly_stats", "search_term_stats", "shop_item_events",
    "auction_shares",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "isoformat"):
        try:
            if getattr(v, "tzinfo", None) is not None:
                v = v.astimezone(__import__("datetime").timezone.utc).replace(tzinfo=None)
        except Exception:
            pass
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=_key)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference lacks columns {missing}"
    return rows_of(recs, columns)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, con, sql, ordered: bool = False):
    cols, got = spark_rows(spark_df)
    want = duck_rows(con, sql, cols)
    if ordered:
        got = [tuple(_norm(r[c]) for c in cols) for r in [x.asDict(recursive=True) for x in spark_df.collect()]]
        res = con.execute(sql)
        names = [d[0] for d in res.description]
        want = [tuple(_norm(dict(zip(names, r))[c]) for c in cols) for r in res.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(cols, g, w):
            if not _close(a, b):
                raise AssertionError(f"row {i} column {c}: {a!r} != reference {b!r}\n got {g}\nwant {w}")

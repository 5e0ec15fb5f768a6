"""Comparison of a Spark result with an independent DuckDB answer over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "scoreboard_files", "news_articles", "team_directory", "team_documents",
    "matchup_requests", "sentiment_lexicon", "season_calendar",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sortable(x):
    if isinstance(x, float):
        return round(x, 4)
    if isinstance(x, tuple):
        return tuple(_sortable(y) for y in x)
    return x


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", _sortable(x) if x is not None else 0)
                 for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def close(a, b, tol=1e-6):
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, con, sql, tol=1e-6, show=5):
    """Same multiset of rows, column by column in order, floats within a relative tolerance."""
    cols = spark_df.columns
    s_rows = sorted(rows_of_spark(spark_df), key=_key)
    d_rel = con.execute(sql)
    d_cols = [c[0] for c in d_rel.description]
    assert [c.lower() for c in d_cols] == [c.lower() for c in cols], (cols, d_cols)
    d_rows = sorted((tuple(_norm(x) for x in r) for r in d_rel.fetchall()), key=_key)
    assert len(s_rows) == len(d_rows), f"row count spark={len(s_rows)} duckdb={len(d_rows)}"
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if not close(a, b, tol)]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "\n".join(f"spark {a}\nduck  {b}" for a, b in bad[:show])

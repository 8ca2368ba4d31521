"""Compare a Spark result with a DuckDB result of the same question."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("repositories", "commits", "fix_events", "audit_predictions", "change_csv_lines")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key, rel=1e-6, abs_=1e-9):
    """Assert two frames hold the same rows by key, with float tolerance."""
    key = list(key)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = got.sort_values(key).reset_index(drop=True)
    w = want.sort_values(key).reset_index(drop=True)
    bad = []
    for c in got.columns:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if not (a is None and b is None):
                    bad.append((c, i, a, b))
                continue
            if isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    bad.append((c, i, a, b))
            elif a != b:
                bad.append((c, i, a, b))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}; keys {g.loc[bad[0][1], key].tolist()}"


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)

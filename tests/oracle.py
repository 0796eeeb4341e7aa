"""Compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TOPIC_TABLES = ["click_log", "ad_log", "key_lines", "ad_engagement", "profile_updates",
                "keyed_values", "grid_csv_lines", "model_params", "staged_rows", "purge_keys"]


def duck(folder: Path, sql: str, tables=TOPIC_TABLES) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        p = folder / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, pd._libs.missing.NAType):
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(v) if not (isinstance(v, float) and math.isnan(v)) else None for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck_df: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(spark_df.columns)
    got = rows(spark_df.toPandas(), cols)
    want = rows(duck_df, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None and b is None) or math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)

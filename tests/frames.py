"""DuckDB over the test tables, and frame comparison with a tolerance for
floating-point noise."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["lab_signal", "segment_samples", "daily_quotes", "movies", "movie_fixes", "short_messages",
          "cell_samples", "episode_steps", "series_responses", "lemmas"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    import pandas as pd
    if hasattr(v, "tolist"):
        v = v.tolist()
    if not isinstance(v, (list, tuple, dict)) and pd.isna(v):
        return None
    return v


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        import pandas as pd
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (list, tuple)):
        return isinstance(b, (list, tuple)) and len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    try:
        import decimal
        if isinstance(a, decimal.Decimal) or isinstance(b, decimal.Decimal):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    except Exception:
        pass
    return a == b


def assert_frames_match(spark_df, sql: str, data_dir: str, key: list[str], rel: float = 1e-7,
                        abs_: float = 1e-9, min_rows: int = 0):
    """Compare a Spark result with DuckDB SQL over the same tables, row by key."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    want = want[cols]
    assert len(got) == len(want), (len(got), len(want))
    assert len(got) >= min_rows, f"only {len(got)} rows"
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for i in range(len(got)):
        for c in cols:
            a, b = got.at[i, c], want.at[i, c]
            assert _close(a, b, rel, abs_), f"row {i} col {c}: spark={a!r} duckdb={b!r} key={got.loc[i, key].to_dict()}"

"""Canonical row comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def _canon(x):
    if x is None:
        return None
    try:
        import pandas as pd

        if x is pd.NaT or (not isinstance(x, (list, tuple, dict, str)) and pd.isna(x)):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(x, bool):
        return int(x)
    try:
        import numpy as np

        if isinstance(x, np.generic):
            x = x.item()
    except ImportError:
        pass
    if isinstance(x, (int, float, decimal.Decimal)):
        f = float(x)
        if math.isnan(f):
            return None
        if f == 0:
            return 0.0
        return f
    if isinstance(x, dt.datetime):
        if x.time() == dt.time(0) and x.tzinfo is None:
            return x.date().isoformat()
        return x.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, (list, tuple)):
        return tuple(_canon(v) for v in x)
    if isinstance(x, dict):
        return tuple(_canon(v) for v in x.values())
    if hasattr(x, "tolist"):
        return tuple(_canon(v) for v in x.tolist())
    return x


def _coarse(x):
    if isinstance(x, float):
        return f"{x:.6g}"
    if isinstance(x, tuple):
        return tuple(_coarse(v) for v in x)
    return x


def canonical_rows(pdf, columns):
    """Rows as tuples of plain values, sorted on a coarse form of the floats."""
    rows = [tuple(_canon(v) for v in row) for row in pdf[columns].itertuples(index=False)]
    return sorted(rows, key=lambda r: repr(_coarse(r)))


def _close(a, b, rel_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel_tol) for x, y in zip(a, b))
    return a == b


def duckdb_tables(sf_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _numeric_frame(df, columns):
    """All columns as float64 (dates as day numbers), or None if any column
    holds text or nested values."""
    import numpy as np
    import pandas as pd

    out = {}
    for c in columns:
        col = df[c]
        if pd.api.types.is_numeric_dtype(col) or pd.api.types.is_bool_dtype(col):
            out[c] = pd.to_numeric(col, errors="coerce").astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(col):
            out[c] = col.astype("int64").astype("float64")
        else:
            return None
    return pd.DataFrame(out).replace({np.nan: np.nan})


def _fast_equal(pdf, ddf, columns, rel_tol):
    """Vectorised comparison of large numeric results: sort both, compare
    column by column. Returns None when it does not apply."""
    import numpy as np

    a, b = _numeric_frame(pdf, columns), _numeric_frame(ddf, columns)
    if a is None or b is None:
        return None
    a = a.sort_values(columns, na_position="first", kind="mergesort").to_numpy()
    b = b.sort_values(columns, na_position="first", kind="mergesort").to_numpy()
    return bool(np.allclose(a, b, rtol=rel_tol, atol=1e-12, equal_nan=True))


def assert_same_rows(spark_df, sql: str, sf_dir: str, rel_tol: float = 1e-9):
    """The Spark DataFrame and the DuckDB statement return the same rows."""
    pdf = spark_df.toPandas()
    ddf = duckdb_tables(sf_dir).sql(sql).df()
    columns = list(pdf.columns)
    assert sorted(columns) == sorted(ddf.columns), (columns, list(ddf.columns))
    if len(pdf) == len(ddf) and len(pdf) > 100_000 and _fast_equal(pdf, ddf, columns, rel_tol):
        return len(pdf)
    a = canonical_rows(pdf, columns)
    b = canonical_rows(ddf, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if not all(_close(x, y, rel_tol) for x, y in zip(a, b)):
        sa, sb = set(map(_coarse, a)), set(map(_coarse, b))
        raise AssertionError(
            f"rows differ; only in spark: {sorted(sa - sb, key=repr)[:3]}; "
            f"only in duckdb: {sorted(sb - sa, key=repr)[:3]}"
        )
    return len(a)

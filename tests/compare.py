"""Frame comparison used by the tests: same columns, same multiset of rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normal_column(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        out = s.astype("datetime64[us]").astype("int64").astype("float64")
        return out.where(s.notna(), np.nan)
    if s.dtype == object:
        sample = s.dropna()
        if len(sample) and isinstance(sample.iloc[0], (dt.date, dt.datetime, pd.Timestamp)):
            return _normal_column(pd.to_datetime(s))
        return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    if pd.api.types.is_bool_dtype(s):
        return s.astype("float64")
    if pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s.astype(object).map(lambda v: None if pd.isna(v) else str(v))


def normalized(pdf: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({c: _normal_column(pdf[c].reset_index(drop=True)) for c in columns})
    keys = []
    for c in columns:
        if out[c].dtype == object:
            keys.append(out[c].fillna("￿~null"))
        else:
            keys.append(out[c].round(6).fillna(np.inf))
    order = pd.DataFrame({i: k for i, k in enumerate(keys)}).sort_values(list(range(len(keys))), kind="stable").index
    return out.loc[order].reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_tol: float = 1e-9) -> None:
    """Assert equal columns and equal rows as multisets, floats within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = normalized(actual, cols), normalized(expected, cols)
    for c in cols:
        x, y = a[c], e[c]
        if x.dtype == object or y.dtype == object:
            bad = ~((x.isna() & y.isna()) | (x.astype(object) == y.astype(object)))
        else:
            xv, yv = x.to_numpy(dtype=float), y.to_numpy(dtype=float)
            bad = ~(np.isclose(xv, yv, rtol=float_tol, atol=float_tol) | (np.isnan(xv) & np.isnan(yv)))
        if bool(np.any(bad)):
            i = int(np.flatnonzero(np.asarray(bad))[0])
            raise AssertionError(f"column {c} differs at sorted row {i}:\n{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")


_INTEGRAL = ("tinyint", "smallint", "int", "bigint", "integer", "hugeint", "ubigint", "uinteger")


def check_against_sql(spark_df, con, sql: str, float_tol: float = 1e-9) -> None:
    """Compare a Spark result with a DuckDB statement over the same tables.

    Integer columns are compared as decimal text, so large ids survive
    pandas' float conversion of nullable integers.
    """
    from pyspark.sql import functions as F
    described = con.execute(f"DESCRIBE {sql}").fetchall()
    duck_cols = [f'CAST("{name}" AS VARCHAR) AS "{name}"' if str(kind).lower() in _INTEGRAL
                 else f'CAST(epoch_us("{name}") AS VARCHAR) AS "{name}"' if str(kind).upper().startswith("TIMESTAMP")
                 else f'"{name}"' for name, kind, *_ in described]
    expected = con.execute(f"SELECT {', '.join(duck_cols)} FROM ({sql})").df()
    spark_cols = [F.col(f.name).cast("string").alias(f.name)
                  if f.dataType.typeName() in ("byte", "short", "integer", "long")
                  else F.unix_micros(F.col(f.name)).cast("string").alias(f.name)
                  if f.dataType.typeName() == "timestamp" else F.col(f.name)
                  for f in spark_df.schema.fields]
    actual = spark_df.select(*spark_cols).toPandas()
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, float_tol)

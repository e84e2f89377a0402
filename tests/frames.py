"""Comparing Spark results with reference rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = [
    "quote_responses", "tick_messages", "stats_messages", "zscore_messages",
    "zscore_documents", "window_specs",
]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return ("~null",)
    return (str(type(v).__name__), v)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a_null = a is None or a is pd.NaT or (isinstance(a, float) and math.isnan(a))
    b_null = b is None or b is pd.NaT or (isinstance(b, float) and math.isnan(b))
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _cell(x):
    if x is pd.NaT or x is None:
        return None
    if isinstance(x, pd.Timestamp):
        return x.to_datetime64()
    if hasattr(x, "item") and not isinstance(x, (list, dict, tuple)):
        return x.item()
    return x


def rows_of(df: pd.DataFrame, columns):
    df = _normalise(df)[list(columns)].astype(object)
    return [tuple(_cell(x) for x in rec) for rec in df.itertuples(index=False, name=None)]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key=None, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of rows; floats compared with a tolerance, NaN equal to null
    only where both sides agree it is missing."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a_rows = rows_of(actual, cols)
    e_rows = rows_of(expected, cols)
    assert len(a_rows) == len(e_rows), f"row count {len(a_rows)} != expected {len(e_rows)}"
    idx = [cols.index(k) for k in key] if key else [i for i, c in enumerate(cols)
                                                     if not isinstance(e_rows[0][i] if e_rows else None, float)]

    def sort_key(r):
        return tuple(_key(r[i]) for i in idx)

    a_rows.sort(key=sort_key)
    e_rows.sort(key=sort_key)
    bad = []
    for a, e in zip(a_rows, e_rows):
        if not all(_same(x, y, rel, abs_tol) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def shuffled_rows(df) -> int:
    """Rows that the exchanges of a query wrote, after running it."""
    df.collect()
    nodes, rows = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
            continue
        if name.endswith("QueryStage"):
            nodes.append(node.plan())
            continue
        if name == "Exchange":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return rows

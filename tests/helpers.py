"""Test helpers: run reference SQL in DuckDB over the same parquet tables and compare result frames."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pandas as pd

TABLES = [
    "patients", "admissions", "diagnoses_icd", "procedures_icd", "chart_events", "lab_events", "input_events",
    "output_events", "procedure_events", "prescriptions", "item_dictionary", "therapy_events", "step_forecasts",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, which must be set)."""
    return os.environ["TEST_DATA_DIR"]


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, columns: list[str] | None = None):
    """Spark result equals the expected frame as a multiset of rows (float tolerance ``tol``)."""
    columns = columns or list(spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(expected, columns), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), f"row differs:\n  spark {x}\n  sql   {y}"


def joins(df) -> int:
    """How many joins the plan of a DataFrame has."""
    return sum("Join" in line for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines())

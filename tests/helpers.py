"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["invoice_history", "invoice_recent", "item_pages", "po_documents",
                  "po_watchlist", "report_window", "quote_grid"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(dir_: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dir_}/{t}.parquet')")
    return con


def norm(v, digits: int = 9, dict_is_struct: bool = False):
    """Comparable form of a value; floats to `digits` significant digits.

    Spark returns structs as Rows (tuples) and maps as dicts; the SQL engine
    returns structs as dicts, so `dict_is_struct` reads its dicts as structs.
    """
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, dict):
        if dict_is_struct:
            return tuple(norm(x, digits, True) for x in v.values())
        return tuple(sorted((norm(k, digits), norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits, dict_is_struct) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else repr(x)) for x in row)


def canon(rows, dict_is_struct: bool = False):
    return sorted((tuple(norm(x, dict_is_struct=dict_is_struct) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(got, want, label=""):
    g, w = canon(got), canon(want, dict_is_struct=True)
    assert len(g) == len(w), f"{label}: {len(g)} rows vs {len(w)} expected"
    for a, b in zip(g, w):
        assert a == b, f"{label}: first difference\n got  {a}\n want {b}"


def date(y, m, d):
    return dt.date(y, m, d)

"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("sessions", "past_sessions", "leads", "vk_ads", "ya_ads", "payments", "campaign_tags")


def _norm(value):
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, list):
        return tuple((v is None, _norm(v) if v is not None else 0) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def normalized(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=_sort_key)


def same_rows(actual, expected, ordered: bool = False) -> tuple[bool, str]:
    a, e = normalized(actual, ordered), normalized(expected, ordered)
    if len(a) != len(e):
        return False, f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re) in enumerate(zip(a, e)):
        if len(ra) != len(re):
            return False, f"row {i}: width {len(ra)} vs {len(re)}"
        for x, y in zip(ra, re):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6):
                    return False, f"row {i}: {ra} != {re}"
            elif x != y:
                return False, f"row {i}: {ra} != {re}"
    return True, ""


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()

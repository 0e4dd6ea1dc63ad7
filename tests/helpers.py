"""Result comparison used by the tests: order-insensitive, typed loosely."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm_value(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return Counter(tuple(norm_value(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff_report(a: Counter, b: Counter, limit: int = 8) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only spark ({sum((a - b).values())}): {only_a}\nonly sql ({sum((b - a).values())}): {only_b}"


def assert_same(df, con, sql: str):
    cols = df.columns
    got = norm_rows(spark_rows(df))
    res = con.sql(sql)
    assert [c.lower() for c in res.columns] == [c.lower() for c in cols], (res.columns, cols)
    want = norm_rows(res.fetchall())
    assert got == want, diff_report(got, want)

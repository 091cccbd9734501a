"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(row[c]) for c in columns) for row in df.collect())


def duck_rows(con, sql, columns):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    index = [names.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in index) for row in rel.fetchall())


def assert_same(actual: Counter, expected: Counter, label: str = ""):
    if actual == expected:
        return
    missing = list((expected - actual).elements())[:5]
    extra = list((actual - expected).elements())[:5]
    raise AssertionError(f"{label}: {sum(actual.values())} rows vs {sum(expected.values())} expected;"
                         f" missing {missing}; unexpected {extra}")

"""Row comparison between Spark results and DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("sessions", "leads", "ya_ads", "vk_ads")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if isinstance(value, dt.timedelta):
        return ("interval_us", value.days * 86_400_000_000 + value.seconds * 1_000_000 + value.microseconds)
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.quantize(decimal.Decimal("0.01"))))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if abs(value) < 1000:
            return ("float", round(value, 6) + 0.0)
        return ("float", float(f"{value:.9g}"))
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck, ordered: bool = False) -> None:
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck]
    if ordered:
        assert [tuple(normalize(v) for v in r) for r in left] == [tuple(normalize(v) for v in r) for r in right]
        return
    a, b = as_bag(left), as_bag(right)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"{len(left)} vs {len(right)} rows; only in Spark: {list(only_spark.items())[:3]}; "
        f"only in DuckDB: {list(only_duck.items())[:3]}"
    )

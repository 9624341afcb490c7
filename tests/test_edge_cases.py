"""Worked cases: each rule of the attribution and reports on a hand-made input."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.edge_data import write_edge_tables
from touchpoint.functions.columns import exact_ratio
from touchpoint.operators import lag
from touchpoint.plans import core


@pytest.fixture(scope="module")
def edge(spark, scratch):
    folder = os.path.join(scratch, "edge")
    write_edge_tables(spark, folder)
    return folder


def d(text):
    return dt.datetime.fromisoformat(text)


def test_last_paid_click(spark, edge):
    rows = {r["visitor_id"]: r for r in core.paid_click_attribution(spark, edge).collect()}
    assert set(rows) == {"a", "b", "c", "d", "e", "h", "i", "j", "k"}
    assert (rows["a"]["utm_source"], rows["a"]["lead_id"]) == ("yandex", "001")
    assert rows["c"]["lead_id"] == "002"  # earlier the same day still qualifies
    assert rows["d"]["lead_id"] is None and rows["d"]["visit_date"] == d("2023-06-05 12:00:00")
    assert rows["e"]["lead_id"] == "004"
    assert rows["k"]["utm_source"] == "vk"  # tie at one instant: smallest source
    assert rows["h"]["closing_reason"] is None and rows["h"]["status_id"] == 142
    assert rows["b"]["lead_id"] is None


def test_campaign_mart_and_top(spark, edge):
    rows = [tuple(r) for r in core.top_campaign_days(spark, edge).collect()]
    assert rows == [
        (dt.date(2023, 6, 2), 4, "yandex", "cpc", "alpha", 401, 2, 2, 1570),
        (dt.date(2023, 6, 1), 2, "vk", "cpc", "beta", 250, 2, 1, 500),
        (dt.date(2023, 6, 3), 1, "vk", "cpc", "alpha", None, 0, 0, None),
        (dt.date(2023, 6, 4), 1, "telegram", "social", None, None, 0, 0, None),
        (dt.date(2023, 6, 5), 1, "vk", "cpc", "beta", 40, 0, 0, None),
        (dt.date(2023, 6, 5), 1, "vk", "cpc", "beta", 60, 0, 0, None),
    ]


def test_source_conversion(spark, edge):
    rows = [tuple(r) for r in core.source_conversion_report(spark, edge).collect()]
    assert rows == [
        ("yandex", 4, 2, Decimal("50.00"), Decimal("100.00")),
        ("vk", 4, 2, Decimal("50.00"), Decimal("50.00")),
        ("telegram", 1, 0, Decimal("0.00"), Decimal("0.00")),
    ]


def test_unit_economics(spark, edge):
    rows = {r["utm_source"]: tuple(r)[1:] for r in core.source_unit_economics(spark, edge).collect()}
    assert rows == {
        "vk": (Decimal("87.50"), Decimal("175.00"), Decimal("350.00"), Decimal("42.86")),
        "yandex": (Decimal("100.25"), Decimal("200.50"), Decimal("200.50"), Decimal("291.52")),
    }


def test_p90_needs_nine_won_leads(spark, edge):
    assert core.won_lead_lag_p90(spark, edge).collect()[0][0] is None


@pytest.mark.parametrize("n,days", [(0, None), (8, None), (9, 9), (10, 9), (12, 11), (19, 18), (20, 18), (100, 90)])
def test_decile_boundary(spark, n, days):
    base = dt.datetime(2023, 6, 1)
    rows = [(f"v{i:03d}", base, base + dt.timedelta(days=i + 1), str(i), 1) for i in range(n)]
    lags = spark.createDataFrame(
        rows, "visitor_id string, visit_date timestamp_ntz, created_at timestamp_ntz, lead_id string, amount bigint"
    ).withColumn("days_till_lead", F.col("created_at") - F.col("visit_date"))
    value = lag.lag_cutoff(lags).collect()[0][0]
    assert value == (None if days is None else dt.timedelta(days=days))


@pytest.mark.parametrize("n", [1, 7, 10, 12, 23, 200])
def test_buckets_match_ntile(spark, n):
    rows = [(f"v{i:03d}", dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1) + dt.timedelta(hours=(i * 7) % 13 - 3),
             str(i), 1) for i in range(n)]
    lags = spark.createDataFrame(
        rows, "visitor_id string, visit_date timestamp_ntz, created_at timestamp_ntz, lead_id string, amount bigint"
    ).withColumn("days_till_lead", F.col("created_at") - F.col("visit_date"))
    ours = {r["visitor_id"]: r["ntl"] for r in lag.lag_buckets(lags).collect()}
    from pyspark.sql import Window

    single = lags.withColumn("ntl", F.ntile(10).over(Window.orderBy("days_till_lead", "visitor_id")))
    assert ours == {r["visitor_id"]: r["ntl"] for r in single.collect()}


@pytest.mark.parametrize(
    "num,den,factor,expected",
    [(201, 200, 1, "1.01"), (-201, 200, 1, "-1.01"), (23, 160, 100, "14.38"), (10049999, 10000000, 1, "1.00"),
     (1, 0, 1, None), (None, 5, 1, None)],
)
def test_exact_ratio(spark, num, den, factor, expected):
    df = spark.createDataFrame([(num, den)], "a bigint, b bigint")
    value = df.select(exact_ratio(F.col("a"), F.col("b"), factor)).collect()[0][0]
    assert value == (None if expected is None else Decimal(expected))


def test_lag_is_wall_clock_in_any_session_zone(spark):
    from touchpoint.functions.columns import lag_micros

    # The session zone skips 02:00-03:00 on 2023-03-12 and repeats 01:00-02:00 on 2023-11-05.
    pairs = spark.createDataFrame(
        [("2023-03-12 02:30:00", "2023-03-12 03:30:00"), ("2023-03-12 01:00:00", "2023-03-12 04:00:00.25"),
         ("2023-11-05 00:30:00", "2023-11-05 02:30:00"), ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00")],
        "start string, end string",
    ).select(F.col("start").cast("timestamp_ntz").alias("s"), F.col("end").cast("timestamp_ntz").alias("e"))
    got = [r[0] for r in pairs.select(lag_micros("s", "e")).collect()]
    assert got == [3_600_000_000, 10_800_250_000, 7_200_000_000, 500_000]

"""Worked cases for the spend ledger, visitor costs, click claims, credit periods and lead features. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from touchpoint.functions.columns import click_id
from touchpoint.operators import acquisition, features, history, spend
from touchpoint.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2023-06-{text}")


def day(number: int) -> dt.date:
    return dt.date(2023, 6, number)


def visits(spark, rows):
    return spark.createDataFrame([(v, at(t), f"https://x.test/{page}", *tags, None) for v, t, page, *tags in rows], SESSIONS_SCHEMA)


@pytest.fixture(scope="module")
def feeds(spark):
    alpha, beta = ("yandex", "cpc", "alpha"), ("vk", "cpc", "beta")
    ya = [(1, "ad", *alpha, None, at("01"), 100), (1, "ad", *alpha, None, at("01"), 100), (1, "ad", *alpha, "b", at("01 12:00"), 50)]
    # The first line is a reseller's second report; the second is for a day that the other feed lacks.
    vk = [(1, "ad", *alpha, None, at("01"), 999), (1, "ad", *alpha, None, at("02"), 30), (2, "ad", *beta, None, at("01"), None)]
    return {"ya_ads": spark.createDataFrame(ya, ADS_SCHEMA), "vk_ads": spark.createDataFrame(vk, ADS_SCHEMA)}


def test_spend_is_counted_once(feeds):
    assert {tuple(r) for r in spend.spend_ledger(feeds).collect()} == {
        (1, day(1), "yandex", "cpc", "alpha", "ya_ads", 150),
        (1, day(2), "yandex", "cpc", "alpha", "vk_ads", 30),
        (2, day(1), "vk", "cpc", "beta", "vk_ads", None),
    }


def test_all_spend_is_spread_over_visitors(spark, feeds):
    alpha = ("yandex", "cpc", "alpha")
    sessions = visits(spark, [("a", "01 09:00", "", *alpha), ("a", "01 10:00", "", *alpha), ("b", "01 11:00", "", *alpha), ("c", "01 11:00", "", "yandex", "cpc", None)])
    won = [("a", "1", 1000, at("05"), None, None, 142), ("a", "1", 1000, at("05"), None, None, 142), ("a", "2", None, at("01"), None, None, 142)]
    leads = spark.createDataFrame(won + [("b", "3", 70, at("05"), None, None, 143), ("z", "4", 9, at("05"), None, None, 142)], LEADS_SCHEMA)
    ledger = spend.spend_ledger(feeds)
    found = {r["visitor_id"]: tuple(r)[1:] for r in acquisition.visitor_costs(sessions, leads, ledger).collect()}
    assert found == {"a": (75.0, 2, 1000), "b": (75.0, 0, 0), "c": (0.0, 0, 0), None: (30.0, 0, 0)}
    none = acquisition.visitor_costs(sessions.limit(0), leads, ledger).collect()
    assert [tuple(r) for r in none] == [(None, 180.0, 0, 0)]


def test_crawlers_share_of_the_spend(spark, feeds):
    alpha = ("yandex", "cpc", "alpha")
    rows = [("bot", "01 09:00", "", *alpha), ("a", "01 09:00", "", *alpha), ("a", "01 09:00", "", *alpha), ("b", "01 09:00", "p", *alpha), ("bot", "02 09:00", "", *alpha)]
    claims = acquisition.crawler_claims(visits(spark, rows), spend.spend_ledger(feeds), spark.createDataFrame([("bot",)], "visitor_id string"))
    assert {tuple(r) for r in claims.collect()} == {
        ("ya_ads", day(1), *alpha, 3, 1, 150, Decimal("50.00")),
        ("vk_ads", day(2), *alpha, 1, 1, 30, Decimal("30.00")),
    }


def test_credit_periods(spark):
    a, b, unnamed = ("vk", "cpc", "a"), ("vk", "cpc", "b"), ("vk", "cpc", None)
    rows = [
        ("v", "01 09:00", "", *a), ("v", "01 10:00", "", *a), ("v", "01 10:00", "", *a),
        ("v", "02 09:00", "", "google", "organic", None),
        ("v", "03 09:00", "", *a), ("v", "03 10:00", "", *b), ("v", "04 09:00", "", *b), ("v", "04 09:00", "", *unnamed),
        ("v", "06 09:00", "", *unnamed), ("v", "07 09:00", "", *unnamed), ("v", "07 11:00", "", *a),
        ("w", "02 09:00", "", *b), ("x", "02 09:00", "", "direct", None, None),
    ]
    assert {tuple(r) for r in history.credit_periods(visits(spark, rows)).collect()} == {
        ("v", at("01 09:00"), at("03 10:00"), *a, 3),
        ("v", at("03 10:00"), at("06 09:00"), *b, 2),
        ("v", at("06 09:00"), at("07 11:00"), *unnamed, 2),
        ("v", at("07 11:00"), None, *a, 1),
        ("w", at("02 09:00"), None, *b, 1),
    }


def test_features_know_only_the_past(spark):
    rows = [
        ("v", "01 09:00", "a?x", "vk", "cpc", "one"), ("v", "01 09:00", "a?x", "vk", "cpc", "one"), ("v", "02 09:00", "a#y", "google", "organic", None),
        ("v", "03 09:00:10", "b", "vk", "cpc", "one"), ("v", "03 09:00:11", "c", "yandex", "cpc", "two"),
    ]
    leads = [("v", "1", 5, at("03 09:00:10"), None, None, 142), ("v", "0", 5, at("01 08:00"), None, None, 143), ("v", "2", 5, at("03 09:00:10"), None, None, 1), (None, "3", 5, at("09"), None, None, 1)]
    found = {r["lead_id"]: tuple(r)[1:] for r in features.lead_features(spark.createDataFrame(leads, LEADS_SCHEMA), visits(spark, rows)).collect()}
    nothing = (0,) * 6 + (None,) * 6
    seen = (3, 2, 3, 2, 1, 2, "vk", "vk", "cpc", "one", 172_810, 0, 1)
    assert found == {"0": (*nothing, 0), "3": (*nothing, 0), "1": seen, "2": seen}


def test_click_ids(spark):
    urls = {
        "https://x/?a=1&click_id=A%20b&click_id=c": "A%20b", "https://x/?click_id=&click_id=d#f": "d", "https://x/?xclick_id=1": None,
        "https://x/#?click_id=1": None, "https://x/?a?click_id=2": None, "https://x/?Click_id=1": None, "https://x/?click_id=a=b?c": "a=b?c", "": None,
    }
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r[0]: r[1] for r in frame.select("url", click_id("url")).collect()} == urls

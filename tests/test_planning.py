"""Worked cases for maturity, shared audiences and the budget plan. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from touchpoint.operators import audience, budget, maturity
from touchpoint.operators.attribution import last_paid_click
from touchpoint.sources.readers import read_leads, read_sessions
from touchpoint.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2023-06-{text}")


def visits(spark, rows):
    return spark.createDataFrame([(v, at(t), "https://x.test/", *tags, None) for v, t, *tags in rows], SESSIONS_SCHEMA)


def test_figures_settle_with_age(spark):
    paid, free = ("vk", "cpc", "alpha"), ("google", "organic", None)
    # a comes back on day 2 and takes the credit along; b's lead comes a day later; the last visit is unpaid.
    sessions = visits(spark, [("a", "01 09:00", *paid), ("a", "01 09:00", *paid), ("b", "01 10:00", *paid), ("a", "02 10:00", *paid), ("c", "04 10:00", *free)])
    leads = spark.createDataFrame([("b", "1", 500, at("02 08:00"), "won", None, 142), ("a", "2", 70, at("02 09:00"), None, None, 143)], LEADS_SCHEMA)
    found = {(r[0].day, r[1]): tuple(r)[2:] for r in maturity.funnel_by_age(sessions, leads, [0, 1, 2, 3]).collect()}
    assert found == {
        (1, 0): (2, 0, 0, None),
        (1, 1): (1, 1, 1, 500),
        (1, 2): (1, 1, 1, 500),
        (1, 3): (1, 1, 1, 500),
        # a's lead is from an hour before the visit of the same day: its amount counts, the lead does not.
        (2, 0): (1, 0, 0, 70),
        (2, 1): (1, 0, 0, 70),
        (2, 2): (1, 0, 0, 70),
    }


def test_shared_audiences(spark):
    one, two, three = ("vk", "cpc", "a"), ("vk", "cpc", "b"), ("yandex", "cpc", "a")
    clicks = [("x", one), ("x", two), ("x", two), ("x", three), ("y", one), ("y", two), ("z", one), ("z", ("vk", "organic", "c")), ("z", ("vk", "cpc", None))]
    found = audience.audience_overlap(visits(spark, [(v, "01", *tags) for v, tags in clicks]))
    assert {tuple(r) for r in found.collect()} == {(*one, *two, 3, 2, 2, 1.0), (*one, *three, 3, 1, 1, 1.0), (*two, *three, 2, 1, 1, 1.0)}


def curves(spark, rows):
    columns = "utm_source string, utm_medium string, utm_campaign string, slope double, intercept double, current_cost double"
    return spark.createDataFrame([("vk", "cpc", str(i), *row) for i, row in enumerate(rows)], columns)


def test_budget_moves_until_gains_are_equal(spark):
    # Leads are 2 * sqrt(x) and sqrt(x): equal gains need four times the cost, so 100 + 100 becomes 160 + 40.
    rows = [(0.5, math.log(2), 100.0), (0.5, 0.0, 100.0), (1.2, 0.0, 50.0), (-0.1, 0.0, 50.0)]
    free = {r["utm_campaign"]: r["planned_cost"] for r in budget.reallocate(curves(spark, rows), 10).collect()}
    assert free == {"0": pytest.approx(160), "1": pytest.approx(40)}
    limited = {r["utm_campaign"]: r["planned_cost"] for r in budget.reallocate(curves(spark, rows), 1.25).collect()}
    assert limited == {"0": pytest.approx(120), "1": pytest.approx(80)}
    assert budget.reallocate(curves(spark, rows[2:])).count() == 0


def test_budget_laws(spark):
    rng = random.Random(5)
    slopes = [rng.uniform(0.3, 0.7) for _ in range(180)] + [1e-9, 1 - 1e-9] * 10
    rows = [(slope, rng.uniform(-1, 1), rng.uniform(50, 500)) for slope in slopes]
    table = curves(spark, rows)
    plan = budget.reallocate(table).join(table.select("utm_campaign", "slope", "intercept"), "utm_campaign").collect()
    assert len(plan) == 200
    assert sum(r["planned_cost"] for r in plan) == pytest.approx(sum(r["current_cost"] for r in plan), rel=1e-9)
    assert sum(r["planned_leads"] for r in plan) >= sum(r["current_leads"] for r in plan)
    near = 1 + 1e-9
    assert all(r["current_cost"] / 2 <= r["planned_cost"] * near and r["planned_cost"] <= r["current_cost"] * 2 * near for r in plan)
    inside = [r for r in plan if r["current_cost"] / 2 * near < r["planned_cost"] < r["current_cost"] * 2 / near]
    gains = [r["intercept"] + math.log(r["slope"]) + (r["slope"] - 1) * math.log(r["planned_cost"]) for r in inside]
    assert len(inside) > 5 and max(gains) - min(gains) < 1e-6
    same = budget.reallocate(table, 1.0)
    assert same.filter(F.abs(F.col("planned_cost") / F.col("current_cost") - 1) > 1e-12).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_forecast_on_known_days(spark, folder):
    sessions, leads = read_sessions(spark, data_folder(folder)), read_leads(spark, data_folder(folder))
    first, last = sessions.agg(F.min(F.to_date("visit_date")), F.max(F.to_date("visit_date"))).first()
    cutoff = last - dt.timedelta(14)
    known = last_paid_click(sessions.filter(F.to_date("visit_date") <= F.lit(cutoff)), leads.filter(F.to_date("created_at") <= F.lit(cutoff)))
    average = {r[0]: (r[1] or 0) / ((cutoff - first).days + 1) for r in known.groupBy("utm_source").agg(F.sum("amount")).collect()}
    actual = {(r[0], r[1]): r[2] or 0 for r in last_paid_click(sessions, leads).groupBy("utm_source", F.to_date("visit_date")).agg(F.sum("amount")).collect()}
    found = maturity.forecast_backtest(sessions, leads).collect()
    assert {(r["utm_source"], r["visit_day"]) for r in found} == {(s, cutoff + dt.timedelta(i)) for s in average for i in range(1, 15)}
    assert len(found) == 14 * len(average)
    for r in found:
        assert r["actual_revenue"] == actual.get((r["utm_source"], r["visit_day"]), 0)
        assert r["average_revenue"] == pytest.approx(average[r["utm_source"]])
        assert r["forecast_revenue"] >= 0
    if folder == "sf0.1":
        error = lambda column: sum(abs(r[column] - r["actual_revenue"]) for r in found)
        assert error("forecast_revenue") < error("average_revenue")


def test_forecast_follows_how_days_settle(spark):
    # Two known days, one forecast day of age 0: a lead on the day of the visit counts, one a day later does not.
    sessions = visits(spark, [("a", "01", "vk", "cpc", "x"), ("b", "02", "vk", "cpc", "x"), ("c", "03", "vk", "cpc", "x")])
    leads = spark.createDataFrame([("a", "1", 500, at("02"), None, None, 142), ("b", "2", 80, at("02"), None, None, 142), ("c", "3", 9, at("03"), None, None, 142)], LEADS_SCHEMA)
    assert [tuple(r) for r in maturity.forecast_backtest(sessions, leads, 1).collect()] == [("vk", dt.date(2023, 6, 3), 9, 290.0, 40.0)]

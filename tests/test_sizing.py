"""Large tables: enough tasks, few rows shuffled, and the same results however visits are dealt out."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from touchpoint.operators import features, quality, sizing
from touchpoint.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA

START = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def visits(spark):
    pick = random.Random(4)
    rows = []
    for _ in range(900):
        visitor = pick.choice(["busy", "busy", *"abcdefgh"])
        when = START + dt.timedelta(minutes=20 * pick.randint(0, 400))
        rows.append((visitor, when, "https://example.org/", pick.choice(["x", "y", "(none)", None]), pick.choice(["cpc", None]), None, None))
    return spark.createDataFrame(rows + rows[:50], SESSIONS_SCHEMA)


def test_visits_of_wanted_visitors(spark, visits):
    wanted = spark.createDataFrame([("a",), ("a",), (None,), ("unknown",)], "visitor_id string")
    found = sizing.visits_of(visits, wanted)
    assert found.columns == visits.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, visits.filter("visitor_id = 'a'").collect()))


def test_repeats_in_large_tables_are_counted_in_more_tasks(visits, monkeypatch, capsys):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 30)
    quality.duplicate_rows_per_day(visits).explain()
    assert ", 32)" in capsys.readouterr().out


def test_only_visits_that_may_repeat_are_shuffled_whole(visits, capsys):
    quality.duplicate_rows_per_day(visits).explain()
    plan = capsys.readouterr().out
    whole = [part for part in plan.split("Exchange hashpartitioning(")[1:] if "landing_page" in part.split(")")[0]]
    assert len(whole) == 1 and "getbit" in whole[0]


def test_repeats_are_equal_in_every_column(spark):
    morning, night, next_day = START, START + dt.timedelta(hours=23), START + dt.timedelta(days=1)
    rows = [
        ("a", morning, "/", "x", None, None, "text"), ("a", morning, "/", "x", None, None, "text"),
        ("a", morning, "/", "x", None, "text", None), ("a", morning, "/", "x", None, None, ""), ("a", morning, "/", "x", None, None, None),
        (None, night, None, None, None, None, None), (None, night, None, None, None, None, None), (None, night, None, None, None, None, None),
        ("a", next_day, "/", "x", None, None, "text"),
        ("b", None, "/", "x", None, None, None), ("b", None, "/", "x", None, None, None),
    ]
    found = quality.duplicate_rows_per_day(spark.createDataFrame(rows, SESSIONS_SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(START.date(), 8, 5, 3), (next_day.date(), 1, 1, 0), (None, 2, 1, 1)}
    assert len(found) == 3
    assert quality.duplicate_rows_per_day(spark.createDataFrame([], SESSIONS_SCHEMA)).collect() == []


def test_lead_features_of_large_tables_take_more_tasks(spark, visits, monkeypatch, capsys):
    rows = [(v, str(i), 10, START + dt.timedelta(days=i % 6), None, None, 142) for i, v in enumerate(["busy", "a", "b", "busy", None, "unknown"])]
    leads = spark.createDataFrame(rows, LEADS_SCHEMA)
    usual = sorted(map(str, features.lead_features(leads, visits).collect()))
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 30)
    many = features.lead_features(leads, visits)
    assert sorted(map(str, many.collect())) == usual
    many.explain()
    assert ", 32)" in capsys.readouterr().out

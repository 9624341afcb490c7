"""Properties of the attribution that must hold on any input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_folder
from touchpoint.functions.columns import is_paid
from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.sources.readers import read_leads, read_sessions


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_one_row_per_paid_visitor(spark):
    sessions = read_sessions(spark, data_folder("odd"))
    out = attr.last_paid_click(sessions, read_leads(spark, data_folder("odd")))
    paid_visitors = sessions.filter(is_paid("medium")).select("visitor_id").distinct().count()
    assert out.count() == paid_visitors == out.select("visitor_id").distinct().count()


def test_funnel_visitors_sum_to_attributed_visitors(spark):
    folder = data_folder("odd")
    attributed = attr.last_paid_click(read_sessions(spark, folder), read_leads(spark, folder))
    total = fun.daily_funnel(attributed).agg(F.sum("visitors_count")).collect()[0][0]
    assert total == attributed.filter(F.col("visitor_id").isNotNull()).count()


def test_repeats_partitioning_and_organic_visits_change_nothing(spark):
    folder = data_folder("sf0.001")
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    base = _rows(attr.last_paid_click(sessions, leads))
    assert _rows(attr.last_paid_click(sessions.unionByName(sessions), leads.unionByName(leads))) == base
    assert _rows(attr.last_paid_click(sessions.repartition(5), leads.repartition(3))) == base
    # Made-up organic visits, later than everything, for visitors that have leads.
    extra = (
        leads.filter(F.col("visitor_id").isNotNull())
        .select("visitor_id")
        .distinct()
        .select(
            "visitor_id",
            F.lit(dt.datetime(2031, 1, 1)).cast("timestamp_ntz").alias("visit_date"),
            F.lit("https://example.test/").alias("landing_page"),
            F.lit("google").alias("source"),
            F.lit("organic").alias("medium"),
            F.lit(None).cast("string").alias("campaign"),
            F.lit(None).cast("string").alias("content"),
        )
    )
    assert _rows(attr.last_paid_click(sessions.unionByName(extra), leads)) == base

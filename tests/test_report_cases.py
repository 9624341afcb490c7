"""Worked cases for the reports: small inputs whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from tests.edge_data import write_edge_tables, write_tables
from touchpoint.plans import core, extended


@pytest.fixture(scope="module")
def edge(spark, scratch):
    folder = os.path.join(scratch, "report-cases")
    write_edge_tables(spark, folder)
    return folder


@pytest.fixture
def tables(spark, scratch, request):
    """Write made-up tables for one test and return their folder."""

    def write(sessions, leads=(), ya_ads=(), vk_ads=()):
        folder = os.path.join(scratch, request.node.name)
        write_tables(spark, folder, list(sessions), list(leads), list(ya_ads), list(vk_ads))
        return folder

    return write


def june(day: int) -> dt.date:
    return dt.date(2023, 6, day)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_first_click_credits_the_first_paid_visit(spark, edge):
    found = {r["visitor_id"]: (r["visit_date"].day, r["utm_source"], r["lead_id"]) for r in core.first_click_attribution(spark, edge).collect()}
    assert found == {
        "a": (1, "vk", "001"),  # the second paid visit and the organic one do not count
        "b": (2, "yandex", None),
        "c": (2, "yandex", "002"),
        "d": (1, "vk", "003"),  # the lead lies between the two visits
        "e": (1, "vk", "004"),
        "h": (1, "vk", "007"),
        "i": (4, "telegram", None),
        "j": (2, "yandex", "008"),
        "k": (3, "vk", None),
    }


def test_daily_source_kpis_take_all_spend_of_the_day(spark, edge):
    assert rows(extended.daily_source_kpis(spark, edge)) == {
        (june(1), "vk", 2, 2, 1, 500, 250, Decimal("100.00")),
        (june(2), "yandex", 4, 2, 2, 1570, 401, Decimal("291.52")),
        (june(3), "vk", 1, 0, 0, None, None, None),
        (june(4), "telegram", 1, 0, 0, None, 30, None),
        (june(5), "vk", 1, 0, 0, None, 100, None),  # the feeds differ, so both totals count
    }


def test_weeks_start_on_monday(spark, edge):
    week = dt.date(2023, 5, 29)
    assert rows(extended.weekly_campaign_funnel(spark, edge)) == {
        (week, "vk", "cpc", "beta", 2, 2, 1, 500),
        (week, "yandex", "cpc", "alpha", 4, 2, 2, 1570),
        (week, "vk", "cpc", "alpha", 1, 0, 0, None),
        (week, "telegram", "social", None, 1, 0, 0, None),
        (june(5), "vk", "cpc", "beta", 1, 0, 0, None),  # 5 June 2023 is a Monday
    }


def test_cumulative_revenue_and_spend(spark, edge):
    assert rows(extended.cumulative_campaign_revenue(spark, edge)) == {
        (june(1), "vk", "cpc", "beta", 500, 250),
        (june(5), "vk", "cpc", "beta", 500, 350),
        (june(2), "yandex", "cpc", "alpha", 1570, 401),
        (june(3), "vk", "cpc", "alpha", 0, 0),
        (june(4), "telegram", "social", None, 0, 0),
    }


def test_spend_and_traffic_that_do_not_meet(spark, edge):
    assert rows(extended.spend_without_traffic(spark, edge)) == {
        (june(9), "yandex", "cpc", "alpha", 999),
        (june(4), "telegram", "social", None, 30),  # a missing campaign matches nothing
    }
    assert rows(extended.paid_traffic_without_spend(spark, edge)) == {
        (june(3), "vk", "cpc", "alpha", 1, 0, 0, None),
        (june(4), "telegram", "social", None, 1, 0, 0, None),
    }


def test_status_mix_per_source(spark, edge):
    assert rows(extended.lead_status_mix(spark, edge)) == {
        ("yandex", 142, 2, 1500, 2 / 3),
        ("yandex", 143, 1, 70, 1 / 3),
        ("vk", 142, 2, 500, 1.0),
    }


def test_sales_without_credit_and_why(spark, edge):
    found = {(r["lead_id"], r["visitor_id"], r["amount"], r["reason"]) for r in extended.lost_attribution_revenue(spark, edge).collect()}
    assert found == {
        ("003", "d", 900, "later_visit"),
        ("005", "e", 800, "other_lead"),
        ("006", "f", 400, "no_paid_visit"),
        ("009", "z", 600, "no_paid_visit"),
    }


def test_lag_percentiles_are_values_that_occur(spark, edge):
    hour = 3600
    assert rows(extended.lead_lag_percentiles_by_source(spark, edge)) == {
        ("yandex", 2, -10 * hour, 48 * hour),  # c's lead came ten hours before its visit
        ("vk", 2, 24 * hour, 48 * hour),
    }


def test_models_side_by_side(spark, edge):
    assert rows(extended.attribution_model_comparison(spark, edge)) == {
        ("last_paid_click", "yandex", 2.0, 1500.0),
        ("last_paid_click", "vk", 2.0, 500.0),
        ("first_paid_click", "yandex", 1.0, 500.0),
        ("first_paid_click", "vk", 4.0, 2400.0),
        # Lead 001 is split between both sources; 002 came before its only visit.
        ("linear", "yandex", 0.5, 500.0),
        ("linear", "vk", 4.5, 2700.0),
    }


def test_campaigns_with_equal_roi_share_a_rank(spark, tables):
    revenue = {"north": 300, "south": 300, "east": 150, "west": None}
    folder = tables(
        [(c, "2023-06-01 10:00:00", "vk", "cpc", c) for c in revenue],
        [(c, str(i), amount, "2023-06-02 10:00:00", "won", "solo", 142) for i, (c, amount) in enumerate(revenue.items())],
        vk_ads=[("2023-06-01 00:00:00", "vk", "cpc", c, 100) for c in revenue],
    )
    found = {(r["utm_campaign"], r["roi"], r["roi_rank"]) for r in extended.campaign_roi_rank(spark, folder).collect()}
    assert found == {("north", Decimal("200.00"), 1), ("south", Decimal("200.00"), 1), ("east", Decimal("50.00"), 3)}


def test_unusual_days_need_a_week_and_more_than_three_medians(spark, tables):
    visitors = {"burst": [1, 1, 1, 1, 2, 2, 4], "triple": [1, 1, 1, 1, 2, 2, 3], "young": [1, 1, 1, 1, 1, 9]}
    folder = tables(
        (f"{campaign}-{day}-{i}", f"2023-06-{day:02d} 10:00:00", "vk", "cpc", campaign)
        for campaign, counts in visitors.items()
        for day, n in enumerate(counts, 1)
        for i in range(n)
    )
    assert rows(extended.campaign_day_anomalies(spark, folder)) == {(june(7), "vk", "cpc", "burst", 4, 1)}


def test_tags_are_cleaned_before_visits_are_judged(spark, tables):
    folder = tables([
        ("n1", "2023-06-01 10:00:00", " VK", "CPC", "Alpha "),
        ("n2", "2023-06-01 11:00:00", "vk", "cpc", "alpha"),
        ("n3", "2023-06-01 12:00:00", "google", "Organic ", None),  # unpaid once cleaned
        ("n4", "2023-06-01 13:00:00", " ", "cpc", "alpha"),
    ])
    assert rows(extended.normalized_utm_funnel(spark, folder)) == {
        (june(1), "vk", "cpc", "alpha", 2, 0, 0, None),
        (june(1), None, "cpc", "alpha", 1, 0, 0, None),
    }


def test_crawlers_do_not_count_in_conversion(spark, tables):
    visits = [(v, f"2023-06-01 10:{i:02d}:00", "vk", "cpc", "alpha") for v, n in (("crawler", 51), ("keen", 50)) for i in range(n)]
    folder = tables(visits + [("calm", "2023-06-01 09:00:00", "vk", "cpc", "alpha")],
                    [(v, str(i), 10, "2023-06-02 10:00:00", "won", "solo", 142) for i, v in enumerate(("crawler", "keen"))])
    assert rows(extended.bot_filtered_conversion(spark, folder)) == {("vk", 2, 1, Decimal("50.00"), Decimal("100.00"))}


def test_landing_pages_are_compared_by_path(spark, tables):
    folder = tables(
        [
            ("p", "2023-06-01 10:00:00", "google", "organic", None, "https://example.test/course?from=search"),
            ("p", "2023-06-02 10:00:00", "vk", "cpc", "alpha", "https://example.test/course#price"),
            ("q", "2023-06-02 11:00:00", "vk", "cpc", "alpha", "https://example.test"),
            ("r", "2023-06-02 12:00:00", "google", "organic", None, "https://other.test/course"),
        ],
        [("p", "1", 700, "2023-06-03 10:00:00", "won", "solo", 142)],
    )
    assert rows(extended.landing_page_performance(spark, folder)) == {("/course", 3, 2, 1, 1, 700), ("/", 1, 1, 1, 0, None)}


def test_response_to_spend_is_a_line_in_logarithms(spark, tables):
    leads_per_day = {"grow": [(1, 0), (2, 1), (4, 3)], "flat": [(10, 1), (20, 1), (30, 1)], "short": [(5, 1), (9, 2)]}
    days = [(c, day, spent, leads) for c, plan in leads_per_day.items() for day, (spent, leads) in enumerate(plan, 1)]
    visitors = [(c, day, i, i < leads) for c, day, _, leads in days for i in range(max(leads, 1))]
    folder = tables(
        [(f"{c}-{day}-{i}", f"2023-06-0{day} 10:00:00", "vk", "cpc", c) for c, day, i, _ in visitors],
        [(f"{c}-{day}-{i}", str(n), 5, f"2023-06-0{day} 12:00:00", None, "solo", 1) for n, (c, day, i, asked) in enumerate(visitors) if asked],
        vk_ads=[(f"2023-06-0{day} 00:00:00", "vk", "cpc", c, spent) for c, day, spent, _ in days],
    )
    found = {r["utm_campaign"]: (r["n"], r["slope"], r["intercept"], r["r2"]) for r in extended.spend_response_curve(spark, folder).collect()}
    assert set(found) == {"grow", "flat"}
    # Leads plus one double whenever spend doubles: slope 1 through the origin.
    assert found["grow"] == pytest.approx((3, 1.0, 0.0, 1.0), abs=1e-9)
    assert found["flat"] == pytest.approx((3, 0.0, math.log(2), 1.0), abs=1e-9)


def test_requests_entered_twice_are_merged(spark, tables):
    folder = tables([], [
        ("m", "1", 10, "2023-06-01 10:00:00", None, "solo", 1),
        ("m", "2", 10, "2023-06-01 10:10:00", "won", "solo", 142),  # ten minutes still belong together
        ("m", "3", 10, "2023-06-01 10:20:01", None, "solo", 1),
        (None, "4", 10, "2023-06-01 10:00:00", None, "solo", 1),
    ])
    found = {r["lead_id"]: (r["merged_into"], r["group_size"]) for r in extended.lead_dedup_fuzzy(spark, folder).collect()}
    assert found == {"1": ("2", 2), "2": ("2", 2), "3": ("3", 1), "4": ("4", 1)}

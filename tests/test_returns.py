"""Expected revenue of open leads, and the range of returns that chance allows."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_folder
from tests.edge_data import write_tables
from touchpoint.operators import returns
from touchpoint.plans import extended


def test_open_leads_bring_what_closed_ones_did(spark, scratch):
    # Made-up leads: of 50 closed ones, 25 were won for 200 each; two are open.
    folder = os.path.join(scratch, "outlook")
    status = [142, 143] * 25 + [1, 1]
    write_tables(
        spark, folder,
        [(f"v{i}", "2023-06-01 10:00:00", "vk", "cpc", "alpha" if i % 2 else "beta") for i in range(52)],
        [(f"v{i}", str(i), 200 if s == 142 else 999, "2023-06-02 10:00:00", None, "solo", s) for i, s in enumerate(status)],
        [], [("2023-06-01 00:00:00", "vk", "cpc", "beta", 1000)],
    )
    found = {r["utm_campaign"]: tuple(r)[3:] for r in extended.campaign_revenue_outlook(spark, folder).collect()}
    assert found == {"beta": (1000, 5000, 1, 100.0, 410.0), "alpha": (None, 0, 1, 100.0, None)}


def test_range_of_returns(spark, scratch):
    # Made-up visitors: "coin" has two, one of whom paid 100; nobody paid in "quiet".
    folder = os.path.join(scratch, "intervals")
    write_tables(
        spark, folder,
        [(v, "2023-06-01 10:00:00", "vk", "cpc", c) for v, c in (("p", "coin"), ("q", "coin"), ("r", "quiet"), ("s", "unfunded"))],
        [("p", "1", 100, "2023-06-02 10:00:00", "won", "solo", 142)],
        [], [("2023-06-01 00:00:00", "vk", "cpc", c, 50) for c in ("coin", "quiet")],
    )
    found = {r["utm_campaign"]: tuple(r)[3:] for r in extended.campaign_roi_intervals(spark, folder).collect()}
    # Of two draws, none, one or both bring 100: a quarter, a half and a quarter of all redraws.
    assert found == {"coin": (2, 50, 100.0, -100.0, 300.0), "quiet": (1, 50, -100.0, -100.0, -100.0)}
    for row in extended.campaign_roi_intervals(spark, data_folder("odd")).collect():
        assert row["roi_low"] <= row["roi_high"]

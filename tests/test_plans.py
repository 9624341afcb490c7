"""Plan shape: pushdown, pruning, partial top-1 before the shuffle, no UDFs in the core."""

from __future__ import annotations

import pytest

from tests.conftest import data_folder
from touchpoint.plans import core

CORE = [
    core.paid_click_attribution,
    core.daily_funnel,
    core.campaign_mart,
    core.funded_campaign_mart,
    core.top_campaign_days,
    core.source_conversion_report,
    core.source_unit_economics,
    core.won_lead_lag,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", CORE, ids=lambda f: f.__name__)
def test_core_plans_stay_in_the_jvm(spark, query):
    text = plan_text(query(spark, data_folder("sf0.001")))
    for bad in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_visit_is_cut_before_the_shuffle(spark):
    text = plan_text(core.paid_click_attribution(spark, data_folder("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_paid_filter_and_pruning_reach_the_scan(spark):
    df = core.daily_funnel(spark, data_folder("sf0.001"))
    text = plan_text(df)
    assert "IsNotNull(medium)" in text
    assert "landing_page" not in text and "content" not in text

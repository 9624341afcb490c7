"""The division of a daily ad budget that can be expected to bring the most leads.

With falling returns, the best division gives every campaign the same gain
from one more rouble, except where a campaign is at a limit of its own. So one
number, that common gain, fixes the whole plan. It is searched for with a few
passes over the campaigns, each of which sums the plan's cost at many gains at
once; only those sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchpoint.operators.funnel import UTM_KEY

PROBES = 64
PASSES = 9


def _cost_at(log_gain: Column) -> Column:
    """What a campaign may cost until one more rouble gains less than ``exp(log_gain)`` leads, within its limits."""
    log_cost = (F.col("intercept") + F.log("slope") - log_gain) / (1 - F.col("slope"))
    free = F.exp(F.least(log_cost, F.log("most")))
    return F.greatest(F.col("least"), F.least(F.col("most"), free))


def reallocate(curves: DataFrame, max_change: float = 2.0) -> DataFrame:
    """The present budget of all campaigns, divided anew for the most expected leads.

    ``curves`` holds each campaign's response line (``intercept``, ``slope``)
    and ``current_cost`` a day. Only campaigns with a slope above 0 and below 1
    take part. No cost is divided or multiplied by more than ``max_change``.
    """
    if max_change < 1:
        raise ValueError("max_change must be at least 1")
    leads_at = lambda cost: F.exp("intercept") * F.pow(cost, F.col("slope")) - 1
    campaigns = (
        curves.filter((F.col("slope") > 0) & (F.col("slope") < 1))
        .select(*UTM_KEY, "slope", "intercept", "current_cost")
        .withColumns({"least": F.col("current_cost") / max_change, "most": F.col("current_cost") * max_change})
        .checkpoint(eager=True)
    )
    gain_at = lambda cost: F.col("intercept") + F.log("slope") + (F.col("slope") - 1) * F.log(cost)
    low, high, budget, dearest, cheapest = campaigns.agg(
        F.min(gain_at("most")), F.max(gain_at("least")), F.sum("current_cost"), F.sum("most"), F.sum("least")
    ).first()
    if budget is None:
        low = high = budget = dearest = cheapest = 0.0
    # The cost falls as the gain rises: it is ``dearest`` at ``low`` and ``cheapest`` at ``high``.
    for _ in range(PASSES):
        probes = sorted({low + (high - low) * i / (PROBES + 1) for i in range(1, PROBES + 1)} - {low, high})
        if not probes or dearest <= cheapest:
            break
        gains = campaigns.withColumn("gain", F.explode(F.array(*[F.lit(p) for p in probes])))
        for gain, cost in sorted(gains.groupBy("gain").agg(F.sum(_cost_at(F.col("gain")))).collect()):
            if cost >= budget:
                low, dearest = gain, cost
            else:
                high, cheapest = gain, cost
                break
    # Between the last two gains the plan is interpolated, so that its cost is the budget.
    part = (budget - cheapest) / (dearest - cheapest) if dearest > cheapest else 0.0
    part = min(1.0, max(0.0, part)) if math.isfinite(part) else 0.0
    planned = part * _cost_at(F.lit(low)) + (1 - part) * _cost_at(F.lit(high))
    return campaigns.withColumn("planned_cost", planned).select(
        *UTM_KEY,
        "current_cost",
        "planned_cost",
        leads_at(F.col("current_cost")).alias("current_leads"),
        leads_at(F.col("planned_cost")).alias("planned_leads"),
    )

"""What campaigns will have returned, and how far chance could have moved it.

Budgets are often cut too early, while leads are still open, or follow a few
lucky sales. ``revenue_outlook`` adds what open leads are expected to bring;
``roi_intervals`` shows what return other visitors of the same kind might
have given.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.functions.columns import WON_STATUS
from touchpoint.operators.funnel import FUNNEL_KEY, UTM_KEY
from touchpoint.operators.models import LOST_STATUS
from touchpoint.operators.quality import distinct_leads

#: Closed leads of the overall average that are mixed into each group's own.
PRIOR_LEADS = 50
REDRAWS = 4_000
#: With more distinct revenues than this, a campaign's near-equal ones are drawn together.
EXACT_REVENUES = 1_000


def _return(revenue, cost):
    return (F.lit(100.0) * (revenue - cost) / cost).cast("double")


def revenue_outlook(credited: DataFrame, leads: DataFrame, ledger: DataFrame, won_status: int = WON_STATUS,
                    lost_status: int = LOST_STATUS) -> DataFrame:
    """Per campaign: spend, revenue won, open leads and what they are expected to bring.

    An open lead is expected to bring what closed leads of its source and
    learning format brought on average, lost ones included; small groups lean
    on the average of all. An open lead's own amount is not used, as it is
    often filled in only when the lead is won.
    """
    formats = distinct_leads(leads).select("lead_id", "learning_format")
    group = ["utm_source", "learning_format"]
    earned = F.when(F.col("status_id") == won_status, F.coalesce("amount", F.lit(0))).otherwise(F.lit(0))
    closed = F.col("status_id").isin(won_status, lost_status)
    counts = (
        credited.filter(F.col("visit_date").isNotNull())
        .join(formats, "lead_id")
        .groupBy(*UTM_KEY, "learning_format")
        .agg(
            F.sum(earned).alias("won_revenue"),
            F.count_if(closed).alias("closed_leads"),
            F.count_if(~closed).alias("open_leads"),
        )
    )
    groups = counts.groupBy(*group).agg(F.sum("won_revenue").alias("revenue"), F.sum("closed_leads").alias("closed")).withColumn("_k", F.lit(0))
    overall = counts.agg(F.try_divide(F.sum("won_revenue"), F.sum("closed_leads")).alias("average")).withColumn("_k", F.lit(0))
    average = F.coalesce("average", F.lit(0.0))
    expected = groups.join(F.broadcast(overall), "_k").select(
        *[F.col(c).alias(f"_{c}") for c in group],
        F.greatest((F.col("revenue") + PRIOR_LEADS * average) / (F.col("closed") + PRIOR_LEADS), F.lit(0.0)).alias("each"),
    )
    same_group = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    campaigns = counts.join(expected, same_group).groupBy(*UTM_KEY).agg(
        F.sum("won_revenue").alias("won_revenue"),
        F.sum("open_leads").alias("open_leads"),
        F.sum(F.col("open_leads") * F.col("each")).alias("open_revenue"),
    )
    spent = ledger.groupBy(*UTM_KEY).agg(F.sum("daily_spent").alias("total_cost"))
    cost = F.col("total_cost")
    return campaigns.join(spent, UTM_KEY, "left").select(
        *UTM_KEY, "total_cost", "won_revenue", "open_leads", "open_revenue",
        F.when(cost > 0, _return(F.col("won_revenue") + F.col("open_revenue"), cost)).alias("roi"),
    )


def _redrawn_revenue(pdf: pd.DataFrame) -> pd.DataFrame:
    """The revenue that 2.5% of redraws stay below, and the one that 2.5% exceed."""
    pdf = pdf.sort_values("revenue")
    visitors = int(pdf["visitors"].sum())
    random = np.random.default_rng(visitors)
    shares = pdf["visitors"].to_numpy() / visitors
    each = pdf["revenue"].to_numpy(dtype=float)
    sums = np.sort(np.concatenate([random.multinomial(visitors, shares, size=REDRAWS // 10) @ each for _ in range(10)]))
    tail = REDRAWS // 40
    return pdf.head(1)[UTM_KEY].assign(low=sums[tail], high=sums[-tail - 1])


def roi_intervals(attributed: DataFrame, funded: DataFrame) -> DataFrame:
    """Return on investment per funded campaign with the range that holds 95% of redraws.

    A redraw takes as many visitors as the campaign had from among them, with
    replacement. Visitors are first counted per campaign and revenue, so a
    task gets one row per distinct revenue, however many visitors there are.
    Where a campaign has very many distinct revenues, those with equal leading
    digits are drawn as their average.
    """
    days = funded.groupBy(*FUNNEL_KEY).agg(F.count("*").alias("times"), F.sum("total_cost").alias("total_cost"))
    costs = days.groupBy(*UTM_KEY).agg(F.sum("total_cost").alias("total_cost")).filter(F.col("total_cost") > 0)
    revenue = (F.coalesce("amount", F.lit(0)) * F.col("times")).cast("double")
    counts = (
        attributed.withColumn("visit_date", F.to_date("visit_date"))
        .join(days, FUNNEL_KEY)
        .groupBy(*UTM_KEY, revenue.alias("revenue"))
        .agg(F.count("*").alias("visitors"))
    )
    distinct = counts.groupBy(*UTM_KEY).agg(
        F.count("*").alias("revenues"), F.sum("visitors").alias("all_visitors"), F.sum(F.col("revenue") * F.col("visitors")).alias("all_revenue")
    )
    digits = F.format_string("%.2e", "revenue")
    drawn_as = F.when(F.col("revenues") > EXACT_REVENUES, digits).otherwise(F.col("revenue").cast("string"))
    drawn = counts.join(distinct, UTM_KEY).groupBy(*UTM_KEY, drawn_as.alias("drawn_as")).agg(
        (F.sum(F.col("revenue") * F.col("visitors")) / F.sum("visitors")).alias("revenue"), F.sum("visitors").alias("visitors")
    )
    tags = ", ".join(f"{c} string" for c in UTM_KEY)
    ranges = drawn.groupBy(*UTM_KEY).applyInPandas(_redrawn_revenue, f"{tags}, low double, high double")
    cost = F.col("total_cost")
    return costs.join(distinct, UTM_KEY).join(ranges, UTM_KEY).select(
        *UTM_KEY, F.col("all_visitors").alias("visitors"), "total_cost",
        _return(F.col("all_revenue"), cost).alias("roi"), _return(F.col("low"), cost).alias("roi_low"), _return(F.col("high"), cost).alias("roi_high"),
    )

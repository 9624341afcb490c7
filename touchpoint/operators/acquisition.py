"""What clicks cost: ad spend spread over visitors, and the share that crawlers caused.

Spend belongs to campaign-days (day, source, medium, campaign). Visits are
reduced to one row per visitor and campaign-day before anything is joined, so
a crawler's many clicks on one day are one row, and only the list of
campaign-days, bounded by the calendar and the campaigns, meets the visits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.functions.columns import WON_STATUS, exact_ratio
from touchpoint.operators.funnel import UTM_KEY
from touchpoint.operators.quality import distinct_leads

CAMPAIGN_DAY = ["spend_day", *UTM_KEY]


def _on_campaign_days(sessions: DataFrame) -> DataFrame:
    """Visits with the spend's names for day and tags; those without all tags match no spend."""
    tags = {"source": "utm_source", "medium": "utm_medium", "campaign": "utm_campaign"}
    return sessions.dropna(subset=list(tags)).withColumnsRenamed(tags).withColumn("spend_day", F.to_date("visit_date"))


def visitor_costs(sessions: DataFrame, leads: DataFrame, ledger: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Per visitor: its share of the spend on its clicks, and the sales it brought.

    The spend of a campaign-day is split evenly over the visitors who clicked
    that campaign that day. What no visitor matches is the cost of one more
    row without a visitor, so the costs always add up to the whole ledger.
    """
    spend = ledger.groupBy(*CAMPAIGN_DAY).agg(F.sum(F.coalesce("daily_spent", F.lit(0))).alias("spent"))
    clicked = _on_campaign_days(sessions).select("visitor_id", *CAMPAIGN_DAY).distinct()
    visitors = clicked.groupBy(*CAMPAIGN_DAY).agg(F.count("*").alias("visitors"))
    shares = spend.join(visitors, CAMPAIGN_DAY, "left").withColumn("ad_cost", F.col("spent") / F.col("visitors"))
    unmatched = shares.agg(F.coalesce(F.sum(F.when(F.col("visitors").isNull(), F.col("spent"))), F.lit(0)).cast("double").alias("ad_cost"))

    none, no_cost = F.lit(0).cast("long"), F.lit(0.0)
    parts = [
        sessions.select("visitor_id", F.lit(True).alias("seen"), no_cost.alias("ad_cost"), none.alias("won_leads"), none.alias("won_revenue")),
        clicked.join(shares.select(*CAMPAIGN_DAY, "ad_cost"), CAMPAIGN_DAY).select("visitor_id", F.lit(True), "ad_cost", none, none),
        distinct_leads(leads)
        .filter((F.col("status_id") == won_status) & F.col("visitor_id").isNotNull())
        .select("visitor_id", F.lit(False), no_cost, F.lit(1).cast("long"), F.coalesce("amount", none)),
    ]
    per_visitor = parts[0].union(parts[1]).union(parts[2]).groupBy("visitor_id").agg(
        F.max("seen").alias("seen"), *[F.sum(c).alias(c) for c in ("ad_cost", "won_leads", "won_revenue")]
    )
    remainder = unmatched.select(F.lit(None).cast("string").alias("visitor_id"), "ad_cost", none.alias("won_leads"), none.alias("won_revenue"))
    return per_visitor.filter("seen").drop("seen").unionByName(remainder)


def crawler_claims(sessions: DataFrame, ledger: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Per feed and campaign-day with clicks by ``crawlers``: what these cost.

    Clicks are distinct visit rows. The claim is the crawlers' share of the
    clicks, taken of the spend, exact to two decimals.
    """
    clicks = _on_campaign_days(sessions.distinct()).groupBy("visitor_id", *CAMPAIGN_DAY).agg(F.count("*").alias("clicks"))
    flagged = clicks.join(crawlers.select("visitor_id", F.lit(True).alias("crawler")), "visitor_id", "left")
    per_day = flagged.groupBy(*CAMPAIGN_DAY).agg(F.sum("clicks").alias("clicks"), F.sum(F.when(F.col("crawler"), F.col("clicks"))).alias("crawler_clicks"))
    spend = ledger.groupBy("feed", *CAMPAIGN_DAY).agg(F.sum(F.coalesce("daily_spent", F.lit(0))).alias("spent"))
    part = F.col("spent").cast("decimal(19,0)") * F.col("crawler_clicks").cast("decimal(19,0)")
    return spend.join(per_day.filter("crawler_clicks > 0"), CAMPAIGN_DAY).select(
        "feed", *CAMPAIGN_DAY, "clicks", "crawler_clicks", "spent", exact_ratio(part, F.col("clicks")).alias("claim")
    )

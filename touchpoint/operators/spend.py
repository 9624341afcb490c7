"""Spend-side reports: per-ad summary, campaign pacing, and the combined feed.

Spend feeds are small next to traffic (one row per ad and day), but every
report still aggregates before it joins or ranks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.operators.funnel import UTM_KEY
from touchpoint.operators.ranking import first_per_group


def tagged_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """All feeds' rows in one frame with ``feed`` naming the origin."""
    frames = [df.select(F.lit(name).alias("feed"), *df.columns) for name, df in feeds.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def ad_summary(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Total spend, active days, first and last day and feed share per ad."""
    rows = tagged_feeds(feeds)
    latest = first_per_group(
        rows.select("feed", "ad_id", "campaign_date", "campaign_name", "utm_campaign"),
        ["feed", "ad_id"],
        [F.col("campaign_date").desc_nulls_last(), F.col("campaign_name").asc_nulls_last(),
         F.col("utm_campaign").asc_nulls_last()],
    ).select("feed", "ad_id", "campaign_name", "utm_campaign")
    totals = rows.groupBy("feed", "ad_id").agg(
        F.sum("daily_spent").alias("total_spent"),
        F.count_distinct(F.to_date("campaign_date")).alias("active_days"),
        F.min(F.to_date("campaign_date")).alias("first_day"),
        F.max(F.to_date("campaign_date")).alias("last_day"),
    )
    feed_total = rows.groupBy("feed").agg(F.sum("daily_spent").alias("_feed_total"))
    joined = totals.join(latest, ["feed", "ad_id"]).join(F.broadcast(feed_total), "feed")
    share = F.when(F.col("_feed_total") != 0, F.col("total_spent") / F.col("_feed_total"))
    return joined.select(
        "feed", "ad_id", "campaign_name", "utm_campaign", "total_spent", "active_days", "first_day", "last_day",
        share.cast("double").alias("spend_share"),
    )


def pacing(combined_spend: DataFrame) -> DataFrame:
    """Cumulative share of each campaign's total spend, day by day."""
    rows = combined_spend.filter(F.col("utm_campaign").isNotNull() & F.col("total_cost").isNotNull())
    campaign = Window.partitionBy(*UTM_KEY)
    running = campaign.orderBy("campaign_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.select(
        "campaign_date", *UTM_KEY,
        F.col("total_cost").alias("day_cost"),
        F.sum("total_cost").over(running).alias("cum_cost"),
        F.sum("total_cost").over(campaign).alias("_total"),
    )
    return out.filter(F.col("_total") > 0).select(
        "campaign_date", *UTM_KEY, "day_cost", "cum_cost", (F.col("cum_cost") / F.col("_total")).cast("double").alias("cum_share")
    )


def campaign_totals(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Spend, spend days, first and last day per UTM key over all feed rows."""
    rows = tagged_feeds(feeds)
    return rows.groupBy(*UTM_KEY).agg(
        F.sum("daily_spent").alias("total_spent"),
        F.count_distinct(F.to_date("campaign_date")).alias("spend_days"),
        F.min(F.to_date("campaign_date")).alias("first_day"),
        F.max(F.to_date("campaign_date")).alias("last_day"),
    )


def spend_ledger(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One figure per ad, day and UTM key, from one feed for each ad and day.

    Rows of a feed that are equal in every column count once. ``feeds`` come in
    order of trust: where an earlier feed reports an ad on a day, a later
    feed's rows for it are a second report (a reseller's, say) and are left
    out, whatever they claim.
    """
    trust = F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(feeds) for x in (name, i)]), F.col("feed"))
    rows = tagged_feeds(feeds).distinct().withColumn("spend_day", F.to_date("campaign_date")).withColumn("_trust", trust)
    most_trusted = F.min("_trust").over(Window.partitionBy("ad_id", "spend_day"))
    kept = rows.withColumn("_most", most_trusted).filter(F.col("_trust") == F.col("_most"))
    return kept.groupBy("ad_id", "spend_day", *UTM_KEY, "feed").agg(F.sum("daily_spent").alias("daily_spent")).select(
        "ad_id", "spend_day", *UTM_KEY, "feed", "daily_spent"
    )

"""Daily campaign funnel, daily ad spend, and the marts that join them.

Both sides are aggregated before they meet: the funnel by visit day and UTM
key, each spend feed by day and UTM key. The join is then between two small
aggregates whose size is bounded by days x campaigns, not by traffic, so
Spark may broadcast either side on its measured size (AQE) and falls back to
a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import WON_STATUS

UTM_KEY = ["utm_source", "utm_medium", "utm_campaign"]
FUNNEL_KEY = ["visit_date", *UTM_KEY]
SPEND_KEY = ["campaign_date", *UTM_KEY]

FUNNEL_COLUMNS = [*FUNNEL_KEY, "visitors_count", "leads_count", "purchases_count", "revenue"]
CAMPAIGN_MART_COLUMNS = [
    "visit_date",
    "visitors_count",
    *UTM_KEY,
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
]
FUNDED_MART_COLUMNS = [
    *FUNNEL_KEY,
    "visitors_count",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
]


def funnel_measures(won_status: int = WON_STATUS) -> list:
    """Aggregates of the funnel over attributed visitor rows.

    A lead counts only when created at or after the visit instant; a purchase
    needs the won status and a closing reason; revenue sums every amount.
    """
    return [
        F.count("visitor_id").alias("visitors_count"),
        F.count(F.when(F.col("visit_date") <= F.col("created_at"), F.col("lead_id"))).alias("leads_count"),
        F.count(F.when(F.col("status_id") == won_status, F.col("closing_reason"))).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    ]


def daily_funnel(attributed: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Visitors, leads, purchases and revenue per visit day and UTM key.

    Each visitor counts once, on the day of its credited visit. Null keys form
    their own group; days without attributed visitors are absent.
    """
    return (
        attributed.groupBy(F.to_date("visit_date").alias("visit_date"), *UTM_KEY)
        .agg(*funnel_measures(won_status))
        .select(*FUNNEL_COLUMNS)
    )


def feed_daily_spend(feed: DataFrame) -> DataFrame:
    """One feed summed per calendar day and UTM key (repeats included)."""
    return feed.groupBy(F.to_date("campaign_date").alias("campaign_date"), *UTM_KEY).agg(
        F.sum("daily_spent").alias("total_cost")
    )


def daily_ad_spend(feeds: Sequence[DataFrame], combine: str = "distinct") -> DataFrame:
    """Daily spend per UTM key over several feeds.

    ``combine="distinct"`` sums each feed separately and takes the set union of
    the results, as the campaign reports do: equal totals reported by two feeds
    collapse into one row, unequal ones stay as two rows. ``combine="sum"``
    adds all feeds' rows into one total per day and key.
    """
    if combine == "sum":
        rows = _union_all([f.select("campaign_date", *UTM_KEY, "daily_spent") for f in feeds])
        return feed_daily_spend(rows)
    if combine != "distinct":
        raise ValueError(f"combine must be 'distinct' or 'sum', not {combine!r}")
    return _union_all([feed_daily_spend(f) for f in feeds]).distinct()


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _spend_on_visit_day(spend: DataFrame) -> DataFrame:
    return spend.withColumnRenamed("campaign_date", "visit_date")


def attach_spend(funnel: DataFrame, spend: DataFrame, how: str = "left") -> DataFrame:
    """Attach daily spend to funnel rows on day and UTM key.

    Keys must be equal and non-null to match. ``how="left"`` keeps funnel rows
    without spend (null total_cost); ``how="inner"`` keeps only matched rows.
    A funnel row matching two spend rows appears once per spend row.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    joined = funnel.join(_spend_on_visit_day(spend), FUNNEL_KEY, how)
    columns = CAMPAIGN_MART_COLUMNS if how == "left" else FUNDED_MART_COLUMNS
    return joined.select(*columns)


def campaign_mart_order() -> list:
    return [
        F.col("revenue").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("visitors_count").desc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("total_cost").asc_nulls_last(),
    ]


def top_campaigns(mart: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` campaign-days with the most revenue (a top-k, not a full sort)."""
    return mart.orderBy(*campaign_mart_order()).limit(n)


def traffic_without_spend(funnel: DataFrame, spend: DataFrame) -> DataFrame:
    """Funnel rows that no spend row matches (null keys never match)."""
    return funnel.join(_spend_on_visit_day(spend), FUNNEL_KEY, "left_anti")


def spend_without_traffic(spend: DataFrame, funnel: DataFrame) -> DataFrame:
    """Spend rows that no funnel row matches (null keys never match)."""
    keys = funnel.select(F.col("visit_date").alias("campaign_date"), *UTM_KEY)
    return spend.join(keys, SPEND_KEY, "left_anti").select(*SPEND_KEY, "total_cost")


def feed_overlap(first: DataFrame, second: DataFrame, names: tuple[str, str] = ("ya", "vk")) -> DataFrame:
    """Days and keys reported by both feeds with each feed's total."""
    a = feed_daily_spend(first).withColumnRenamed("total_cost", f"{names[0]}_total")
    b = feed_daily_spend(second).withColumnRenamed("total_cost", f"{names[1]}_total")
    both = a.join(b, SPEND_KEY, "inner")
    same = F.coalesce(F.col(f"{names[0]}_total") == F.col(f"{names[1]}_total"), F.lit(False))
    return both.select(*SPEND_KEY, f"{names[0]}_total", f"{names[1]}_total", same.alias("same_total"))


def weekly_funnel(funnel: DataFrame) -> DataFrame:
    """The daily funnel rolled up to calendar weeks starting on Monday."""
    return funnel.groupBy(F.date_trunc("week", "visit_date").cast("date").alias("week_start"), *UTM_KEY).agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.sum("revenue").alias("revenue"),
    )


def cumulative_revenue(mart: DataFrame) -> DataFrame:
    """Running revenue and matched spend per campaign, day by day.

    The window is partitioned by campaign, so its state is one campaign's days
    (bounded by the calendar), never the whole table.
    """
    daily = mart.groupBy(*FUNNEL_KEY).agg(
        F.sum(F.coalesce("revenue", F.lit(0))).alias("day_revenue"),
        F.sum(F.coalesce("total_cost", F.lit(0))).alias("day_cost"),
    )
    running = Window.partitionBy(*UTM_KEY).orderBy("visit_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        *FUNNEL_KEY,
        F.sum("day_revenue").over(running).alias("cum_revenue"),
        F.sum("day_cost").over(running).alias("cum_cost"),
    )

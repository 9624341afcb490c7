"""The campaign and dashboard reports, as functions of (spark, input folder).

Each function reads the tables it needs with declared schemas and composes the
operators into one lazy plan; nothing is collected. The reports are:

* the last-paid-click visitor mart and its variants (any visit, first visit);
* the daily campaign funnel, daily ad spend, and the campaign marts with
  spend attached (all funnel rows, or only those with spend);
* the top campaign-days by revenue;
* conversion per source, unit costs and ROI per source;
* the visit-to-lead lag of won leads, its ten buckets and the 90% figure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.operators import lag
from touchpoint.operators import metrics
from touchpoint.sources.readers import read_ad_feeds, read_inputs, read_leads, read_sessions


def _last_paid(spark: SparkSession, folder: str) -> DataFrame:
    return attr.last_paid_click(read_sessions(spark, folder), read_leads(spark, folder))


def _last_any(spark: SparkSession, folder: str) -> DataFrame:
    return attr.last_any_click(read_sessions(spark, folder), read_leads(spark, folder))


def paid_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visitor with a paid visit: latest paid visit and its lead."""
    return _last_paid(spark, folder)


def any_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visitor: latest visit of any kind and its lead."""
    return _last_any(spark, folder)


def first_click_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """One row per visitor with a paid visit: first paid visit and its lead."""
    return attr.first_paid_click(read_sessions(spark, folder), read_leads(spark, folder))


def daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors, leads, purchases and revenue per visit day and UTM key."""
    return fun.daily_funnel(_last_paid(spark, folder))


def daily_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend per UTM key, feeds combined by set union."""
    return fun.daily_ad_spend(list(read_ad_feeds(spark, folder).values()))


def combined_spend_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spend per UTM key, feeds added together."""
    return fun.daily_ad_spend(list(read_ad_feeds(spark, folder).values()), combine="sum")


def _funnel_and_spend(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    inputs = read_inputs(spark, folder)
    funnel = fun.daily_funnel(attr.last_paid_click(inputs.sessions, inputs.leads))
    return funnel, fun.daily_ad_spend(inputs.feeds)


def campaign_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Every funnel row with its spend attached (null when none)."""
    funnel, spend = _funnel_and_spend(spark, folder)
    return fun.attach_spend(funnel, spend, "left")


def funded_campaign_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel rows that have matching spend, with that spend."""
    funnel, spend = _funnel_and_spend(spark, folder)
    return fun.attach_spend(funnel, spend, "inner")


def top_campaign_days(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen campaign-days with the most attributed revenue."""
    return fun.top_campaigns(campaign_mart(spark, folder), 15)


def source_conversion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Click-to-lead and lead-to-payment conversion per source, best first."""
    rates = metrics.conversion_rates(daily_funnel(spark, folder), by=["utm_source"])
    return rates.select(
        F.col("utm_source").alias("source"),
        "visitors_count",
        "leads_count",
        "conversion_from_click_to_lead",
        "conversion_from_lead_to_payment",
    ).orderBy(F.col("conversion_from_lead_to_payment").desc_nulls_last(), F.col("source").asc_nulls_last())


def source_unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Cost per visitor, lead and purchase, and ROI, per source with spend."""
    econ = metrics.unit_economics(funded_campaign_mart(spark, folder), by=["utm_source"])
    return econ.select("utm_source", "cpu", "cpl", "cppu", "roi")


def won_lead_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads with the time from their credited visit (any kind)."""
    return lag.lead_lag(_last_any(spark, folder))


def lead_lag_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Won leads split into ten equal-count buckets by lag."""
    return lag.lag_buckets(won_lead_lag(spark, folder), 10)


def won_lead_lag_p90(spark: SparkSession, folder: str) -> DataFrame:
    """The lag within which 90% of won leads arrive (credited visit of any kind)."""
    return lag.lag_cutoff(won_lead_lag(spark, folder), bucket=9, buckets=10)


def paid_lead_lag_p90(spark: SparkSession, folder: str) -> DataFrame:
    """The same 90% lag figure measured from the last paid click."""
    return lag.lag_cutoff(lag.lead_lag(_last_paid(spark, folder)), bucket=9, buckets=10)


def visitor_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The last-paid-click visitors in report order (largest deal first), not written."""
    return attr.visitor_mart(_last_paid(spark, folder))

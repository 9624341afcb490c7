"""Streaming and incremental reports as functions of (spark, input folder).

Each stream's tables and checkpoint are named after a digest of the input
folder, so two inputs never share progress; rerunning on the same input
resumes from the checkpoint and returns the same result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from touchpoint.streaming import jobs as live
from touchpoint.sources.tables import output_root


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:10]


def incremental_attribution_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The last-paid-click visitor table kept current from the visit stream."""
    return live.incremental_attribution(spark, folder, output_root(spark), target=f"visitor_mart_live_{_tag(folder)}")


def streaming_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """The daily campaign funnel kept current from the visit stream."""
    return live.streaming_funnel(spark, folder, output_root(spark), target=f"daily_funnel_live_{_tag(folder)}")


def streaming_lead_lag_p90(spark: SparkSession, folder: str) -> DataFrame:
    """The 90% won-lead lag kept current from the visit and lead streams."""
    return live.streaming_lag_p90(spark, folder, output_root(spark), target=f"won_lead_lag_p90_live_{_tag(folder)}")


def streaming_hourly_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly visits and visitors per source and medium from the visit stream."""
    return live.streaming_hourly_visits(spark, folder, output_root(spark), name=f"hourly_visits_log_{_tag(folder)}")


def streaming_visit_sessionization(spark: SparkSession, folder: str) -> DataFrame:
    """Browsing sessions split by 30 minutes of inactivity, from the visit stream."""
    return live.streaming_sessionization(spark, folder, output_root(spark), name=f"visit_log_{_tag(folder)}")


def streaming_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running spend totals per UTM key from both feed streams."""
    return live.streaming_spend_totals(spark, folder, output_root(spark), name=f"spend_log_{_tag(folder)}")

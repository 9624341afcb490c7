"""Fitted reports: scoring laws, segments, forecast horizon, duplicate groups."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.conftest import data_folder
from touchpoint.plans import extended
from touchpoint.sources.readers import read_leads


def _labeled(spark, folder, scores):
    leads = read_leads(spark, folder).select("lead_id", "status_id").distinct()
    return scores.join(leads, "lead_id").filter(F.col("status_id").isin(142, 143)).withColumn(
        "label", (F.col("status_id") == 142).cast("double")
    )


def _auc(df) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="p_won", labelCol="label").evaluate(df)


def test_propensity_is_calibrated_and_ranks(spark):
    folder = data_folder("sf0.01")
    scores = extended.lead_win_propensity(spark, folder)
    assert scores.count() == read_leads(spark, folder).select("lead_id").distinct().count()
    assert scores.filter((F.col("p_won") < 0) | (F.col("p_won") > 1) | F.col("p_won").isNull()).count() == 0
    labeled = _labeled(spark, folder, scores)
    mean_p, rate = labeled.agg(F.avg("p_won"), F.avg("label")).collect()[0]
    assert abs(mean_p - rate) <= 0.02
    assert _auc(labeled) >= 0.58


def test_segments_and_forecast(spark):
    folder = data_folder("sf0.01")
    seg = extended.campaign_clustering(spark, folder)
    assert seg.count() == extended.campaign_conversion(spark, folder).count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    fc = extended.daily_revenue_forecast(spark, folder)
    days = sorted(r[0] for r in fc.select("forecast_date").distinct().collect())
    assert days[0] == dt.date(2025, 5, 1) and len(days) == 14
    assert fc.filter(F.col("revenue_forecast") < 0).count() == 0


def test_duplicate_leads_group_bursts(spark):
    folder = data_folder("odd")
    merged = extended.lead_dedup_fuzzy(spark, folder)
    assert merged.count() == read_leads(spark, folder).select("lead_id").distinct().count()
    groups = merged.groupBy("merged_into").agg(F.count(F.lit(1)).alias("n"), F.max("group_size").alias("size"))
    assert groups.filter(F.col("n") != F.col("size")).count() == 0

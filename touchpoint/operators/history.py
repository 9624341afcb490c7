"""The history of each visitor's last-paid-click credit as periods of validity.

A paid visit holds the credit until the visitor's next one. Neighbouring
visits of one campaign make one period. Order within a visitor is worked out
per day first; only one row per visitor and day, bounded by the calendar, is
then ordered over all days. So a crawler with a large part of all visits is
spread over as many tasks as it has active days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import is_paid

_TAGS = ("source", "medium", "campaign")


def _nulls_last(name: str) -> list[Column]:
    return [F.col(name).isNull().alias(f"no_{name}"), F.col(name)]


def credit_periods(sessions: DataFrame) -> DataFrame:
    """One row per visitor and unbroken run of credited visits with the same source, medium and campaign.

    Of several paid visits at one instant, the one with the smallest tags
    (nulls last) holds the credit. ``valid_to`` is the next row's
    ``valid_from``, null for the period that still holds; ``touches`` counts
    the visits of the run.
    """
    tag = F.struct(*[part for name in _TAGS for part in _nulls_last(name)])
    holding = (
        sessions.filter(is_paid("medium"))
        .groupBy("visitor_id", F.to_date("visit_date").alias("day"), "visit_date")
        .agg(F.min(tag).alias("tag"))
    )
    in_day, over_days = (Window.partitionBy(*keys).orderBy(order) for keys, order in ((("visitor_id", "day"), "visit_date"), (("visitor_id",), "day")))
    days = holding.groupBy("visitor_id", "day").agg(F.count("*").alias("visits"), F.max_by("tag", "visit_date").alias("last_tag"))
    earlier = over_days.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "visitor_id",
        "day",
        F.lag("last_tag").over(over_days).alias("tag_before"),
        F.coalesce(F.sum("visits").over(earlier), F.lit(0)).alias("visits_before"),
        F.sum("visits").over(Window.partitionBy("visitor_id")).alias("all_visits"),
    )
    placed = holding.select("*", F.lag("tag").over(in_day).alias("previous"), F.row_number().over(in_day).alias("place")).join(days, ["visitor_id", "day"])
    starts = placed.filter(~F.col("tag").eqNullSafe(F.coalesce("previous", "tag_before"))).select(
        "visitor_id", "day", "visit_date", "tag", "all_visits", (F.col("visits_before") + F.col("place")).alias("place")
    )
    start = F.struct("visit_date", "place")
    later = starts.groupBy("visitor_id", "day").agg(F.min(start).alias("first")).select("visitor_id", "day", F.lead("first").over(over_days).alias("next_day"))
    following = F.coalesce("next", "next_day")
    return (
        starts.withColumn("next", F.lead(start).over(in_day))
        .join(later, ["visitor_id", "day"])
        .select(
            "visitor_id",
            F.col("visit_date").alias("valid_from"),
            following["visit_date"].alias("valid_to"),
            *[F.col(f"tag.{name}").alias(f"utm_{name}") for name in _TAGS],
            (F.coalesce(following["place"], F.col("all_visits") + 1) - F.col("place")).alias("touches"),
        )
    )

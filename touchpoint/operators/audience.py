"""Which campaigns reach the same people.

Visitors who clicked the same set of campaigns are counted together, so pairs
are built once per distinct set, not once per visitor, and the number of pairs
a set can give is bounded by the number of campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import is_paid

_TAGS = ("source", "medium", "campaign")


def audience_overlap(sessions: DataFrame) -> DataFrame:
    """Every pair of campaigns with common visitors, with both audiences and their overlap.

    ``sessions`` carry clean tags. A campaign is a paid visit's source, medium
    and campaign, none of them null. ``overlap`` is the part of the smaller
    audience that the other campaign reaches too.
    """
    clicks = sessions.filter(is_paid("medium")).select("visitor_id", F.struct(*_TAGS).alias("clicked")).dropna(subset=["visitor_id"])
    clicks = clicks.filter(F.col("clicked.source").isNotNull() & F.col("clicked.campaign").isNotNull())
    sets = clicks.groupBy("visitor_id").agg(F.array_sort(F.collect_set("clicked")).alias("clicked")).groupBy("clicked").agg(F.count("*").alias("visitors"))
    # A campaign also pairs with itself: that count is its audience.
    pairs = (
        sets.select("clicked", "visitors", F.posexplode("clicked").alias("place", "a"))
        .select("a", "visitors", F.explode(F.slice("clicked", F.col("place") + 1, F.size("clicked"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("visitors").alias("common_visitors"))
    )
    own = F.when(F.col("a") == F.col("b"), F.col("common_visitors"))
    audiences = [F.max(own).over(Window.partitionBy(side)).alias(f"visitors_{side}") for side in "ab"]
    return (
        pairs.select("*", *audiences)
        .filter(F.col("a") != F.col("b"))
        .select(
            *[F.col(f"{side}.{tag}").alias(f"{tag}_{side}") for side in "ab" for tag in _TAGS],
            "visitors_a",
            "visitors_b",
            "common_visitors",
            (F.col("common_visitors") / F.least("visitors_a", "visitors_b")).alias("overlap"),
        )
    )

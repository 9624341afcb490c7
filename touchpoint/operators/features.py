"""What is known of a lead's visitor when the lead is created, for scoring leads.

Counts of distinct values up to a moment are running totals of first
sightings: a source counts from the visit that first showed it. So no lead is
paired with its visits and no lists are kept, and the totals are carried from
day to day, which spreads a very active visitor over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.functions.columns import is_paid, lag_micros, page_path
from touchpoint.operators import asof
from touchpoint.operators.quality import distinct_leads
from touchpoint.operators.sizing import dealt_out, tasks_for, visits_of
from touchpoint.operators.touches import latest_visits

#: Each count with the value whose first sightings it adds up.
FIRST_SEEN = {"active_days": "day", "sources": "source", "campaigns": "campaign", "pages": "page"}
COUNTS = ["visits", "paid_visits", *FIRST_SEEN]


def _sightings(visits: DataFrame) -> DataFrame:
    """Per visitor and moment, how much each count rises."""
    one = lambda condition: condition.cast("long")
    every = visits.select("visitor_id", "_pt", F.lit(1).cast("long").alias("visits"), one(is_paid("medium")).alias("paid_visits"), *[F.lit(0).cast("long").alias(c) for c in FIRST_SEEN])
    shown = F.array(*[F.struct(F.lit(count).alias("count"), F.col(value).cast("string").alias("value")) for count, value in FIRST_SEEN.items()])
    first = visits.select("visitor_id", "_pt", F.inline(shown)).filter(F.col("value").isNotNull()).groupBy("visitor_id", "count", "value").agg(F.min("_pt").alias("_pt"))
    zero = F.lit(0).cast("long")
    new = first.select("visitor_id", "_pt", zero.alias("visits"), zero.alias("paid_visits"), *[one(F.col("count") == c).alias(c) for c in FIRST_SEEN])
    return every.union(new).groupBy("visitor_id", "_pt").agg(*[F.sum(c).alias(c) for c in COUNTS])


def lead_features(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per lead: visit counts, first and last source, time since both, and earlier leads.

    Visits and leads dated after the lead change nothing, nor do the lead's own
    status, reason and amount, so the features can be learned from.
    """
    unique = distinct_leads(leads).select("lead_id", "visitor_id", "created_at")
    asks = unique.filter(F.col("visitor_id").isNotNull()).select("visitor_id", F.col("lead_id").alias("_qid"), F.col("created_at").alias("_qt"))
    tasks = tasks_for(sessions)
    visits = (
        dealt_out(visits_of(sessions, asks.select("visitor_id")), tasks, "visitor_id")
        .distinct()
        .withColumns({"_pt": F.col("visit_date"), "day": F.to_date("visit_date"), "page": page_path("landing_page")})
    )
    counts = asof.running_totals(_sightings(visits), asks, "visitor_id", COUNTS, carry=["_qid"], tasks=tasks)
    just_before = asks.withColumn("_qt", F.col("_qt") - F.expr("INTERVAL 1 MICROSECOND"))
    created = asks.groupBy("visitor_id", F.col("_qt").alias("_pt")).agg(F.count("*").alias("earlier_leads"))
    earlier = asof.running_totals(created, just_before, "visitor_id", ["earlier_leads"], carry=["_qid"], tasks=tasks)
    first = visits.groupBy("visitor_id").agg(F.min(F.struct("_pt", F.col("source").isNull().alias("no_source"), "source")).alias("first"))
    last = latest_visits(visits.select("visitor_id", "_pt", "source", "medium", "campaign"), asks, tasks).withColumnRenamed("_point", "last")

    rows = unique.join(counts.join(earlier, "_qid").join(last, "_qid").withColumnRenamed("_qid", "lead_id"), "lead_id", "left").join(first, "visitor_id", "left")
    known = F.col("first._pt") <= F.col("created_at")
    seconds = lambda since: F.floor(lag_micros(since, F.col("created_at")) / 1_000_000)
    return rows.select(
        "lead_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.when(known, F.col("first.source")).alias("first_source"),
        *[F.col(f"last.{c}").alias(f"last_{c}") for c in ("source", "medium", "campaign")],
        F.when(known, seconds(F.col("first._pt"))).alias("seconds_since_first"),
        seconds(F.col("last.visit_date")).alias("seconds_since_last"),
        F.coalesce("earlier_leads", F.lit(0)).cast("long").alias("earlier_leads"),
    )

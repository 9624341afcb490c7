"""Visit-level attribution: one credited visit and one lead per visitor.

The credited visit is each visitor's latest (or first) visit, optionally only
among paid visits. The lead attached to it is the visitor's earliest lead
created on a calendar day not before that visit's day; a lead earlier on the
same day still qualifies, a lead from an earlier day does not, and a visitor
without such a lead keeps null lead columns even if older leads exist.

Plan: the winning visit is picked *before* any join (top-1 per visitor,
partial before the shuffle), so the leads join sees one row per visitor
instead of visits x leads pairs, and the hot crawler cookie never reaches it
as more than one row. The leads are cut the same way to one row per visitor
and lead day. The join is an equi join on ``visitor_id`` with the day test
as a residual condition, and the lead pick reuses the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.functions.columns import UNPAID_MEDIA, is_paid
from touchpoint.operators.ranking import first_per_group

ATTRIBUTION_COLUMNS = [
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "lead_id",
    "created_at",
    "amount",
    "closing_reason",
    "status_id",
]


def visit_order(latest: bool = True) -> list:
    """Winning-visit order: by time, then source, medium, campaign (nulls last)."""
    when = F.col("visit_date").desc_nulls_last() if latest else F.col("visit_date").asc_nulls_last()
    return [
        when,
        F.col("source").asc_nulls_last(),
        F.col("medium").asc_nulls_last(),
        F.col("campaign").asc_nulls_last(),
    ]


LEAD_ORDER_COLUMNS = ["created_at", "lead_id", "amount", "closing_reason", "status_id"]


def lead_order() -> list:
    """Chosen-lead order: earliest created_at, then the other columns, nulls last."""
    return [F.col(c).asc_nulls_last() for c in LEAD_ORDER_COLUMNS]


def credited_visits(
    sessions: DataFrame,
    paid_only: bool = True,
    unpaid: Iterable[str] = UNPAID_MEDIA,
    latest: bool = True,
) -> DataFrame:
    """One row per visitor: its latest (or first) visit, paid ones only if asked."""
    visits = sessions.select("visitor_id", "visit_date", "source", "medium", "campaign")
    if paid_only:
        visits = visits.filter(is_paid("medium", unpaid))
    return first_per_group(visits, ["visitor_id"], visit_order(latest))


def first_lead_per_day(leads: DataFrame) -> DataFrame:
    """Each visitor's first lead (in ``lead_order``) per lead day.

    Which lead a visit gets depends only on the lead's day, so the first lead
    of each day is all the join needs. A ``min`` over an ordering struct is
    combined on each map partition before its shuffle: copies of a lead row,
    and a visitor holding a large share of all leads, reach the join as at
    most one row per day.
    """
    rank = F.struct(
        *[item for c in LEAD_ORDER_COLUMNS for item in (F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c))]
    )
    firsts = (
        leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy(F.col("visitor_id").alias("_lead_visitor"), F.to_date("created_at").alias("_lead_day"))
        .agg(F.min(rank).alias("_lead"))
    )
    return firsts.select("_lead_visitor", "_lead_day", *[F.col(f"_lead.{c}").alias(c) for c in LEAD_ORDER_COLUMNS])


def attach_lead(winners: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach each winner's earliest lead created on or after the visit's day."""
    lead_cols = first_lead_per_day(leads)
    cond = (F.col("visitor_id") == F.col("_lead_visitor")) & (F.col("_lead_day") >= F.to_date("visit_date"))
    joined = winners.join(lead_cols, cond, "left").drop("_lead_visitor", "_lead_day")
    picked = first_per_group(joined, ["visitor_id"], lead_order())
    return picked.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        "lead_id",
        "created_at",
        "amount",
        "closing_reason",
        "status_id",
    )


def attribute(
    sessions: DataFrame,
    leads: DataFrame,
    paid_only: bool = True,
    unpaid: Iterable[str] = UNPAID_MEDIA,
    latest: bool = True,
) -> DataFrame:
    """Credit each visitor to one visit and attach one lead.

    ``paid_only=True, latest=True`` is the last-paid-click model;
    ``paid_only=False`` credits the latest visit of any kind;
    ``latest=False`` credits the first (paid) visit.
    """
    winners = credited_visits(sessions, paid_only=paid_only, unpaid=unpaid, latest=latest)
    return attach_lead(winners, leads)


def last_paid_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    return attribute(sessions, leads, paid_only=True, latest=True)


def last_any_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    return attribute(sessions, leads, paid_only=False, latest=True)


def first_paid_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    return attribute(sessions, leads, paid_only=True, latest=False)


def mart_order() -> list:
    """Visitor-mart order: largest deal first, then visit time and UTM key."""
    return [
        F.col("amount").desc_nulls_last(),
        F.col("visit_date").asc_nulls_last(),
        F.col("utm_source").asc_nulls_last(),
        F.col("utm_medium").asc_nulls_last(),
        F.col("utm_campaign").asc_nulls_last(),
        F.col("visitor_id").asc_nulls_last(),
    ]


def visitor_mart(attributed: DataFrame) -> DataFrame:
    """The attributed visitors in report order (largest deal first)."""
    return attributed.orderBy(*mart_order())

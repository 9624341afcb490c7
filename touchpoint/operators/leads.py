"""Lead-level reports: formats, closing reasons, stage mix, lost credit and
the visits each lead's visitor made before it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchpoint.functions.columns import WON_STATUS, is_paid, lag_micros
from touchpoint.operators import asof
from touchpoint.operators.quality import distinct_leads
from touchpoint.operators.sizing import visits_of


def format_revenue(leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Leads, wins, won revenue and win rate per learning format."""
    won = F.col("status_id") == won_status
    return (
        distinct_leads(leads)
        .groupBy("learning_format")
        .agg(
            F.count("lead_id").alias("leads"),
            F.count(F.when(won, F.col("lead_id"))).alias("won_leads"),
            F.sum(F.when(won, F.col("amount"))).alias("won_revenue"),
        )
        .withColumn("win_rate", (F.col("won_leads") / F.col("leads")).cast("double"))
    )


@F.pandas_udf(T.StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalize_reason(col: F.Column) -> F.Column:
    """NFC form, trimmed, inner white space collapsed, lower-cased; empty is null.

    The NFC step is an Arrow-batched UDF (Spark has no Unicode normalization
    built-in); callers apply it to aggregated rows, not to every lead.
    """
    collapsed = F.lower(F.trim(F.regexp_replace(_nfc(col), r"(?U)\s+", " ")))
    return F.when(collapsed == "", F.lit(None).cast("string")).otherwise(collapsed)


def reason_breakdown(leads: DataFrame) -> DataFrame:
    """Lead counts and amounts per normalized closing reason and status."""
    raw = distinct_leads(leads).groupBy("closing_reason", "status_id").agg(
        F.count("lead_id").alias("leads"), F.sum("amount").alias("amount_total")
    )
    return raw.groupBy(normalize_reason(F.col("closing_reason")).alias("reason"), "status_id").agg(
        F.sum("leads").alias("leads"), F.sum("amount_total").alias("amount_total")
    )


def status_mix(attributed: DataFrame) -> DataFrame:
    """Stage mix of attributed leads per source, with each stage's share."""
    counts = attributed.filter(F.col("lead_id").isNotNull()).groupBy("utm_source", "status_id").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("amount").alias("amount_total")
    )
    # Per-source totals via a window over the small per-(source, stage) table.
    per_source = Window.partitionBy("utm_source")
    return counts.select(
        "utm_source", "status_id", "leads", "amount_total",
        (F.col("leads") / F.sum("leads").over(per_source)).cast("double").alias("share"),
    )


def lost_won_leads(leads: DataFrame, sessions: DataFrame, attributed: DataFrame,
                   won_status: int = WON_STATUS) -> DataFrame:
    """Won leads the last-paid-click mart does not credit, with the reason.

    no_paid_visit: no visitor or no paid visit; later_visit: the credited
    visit falls on a later day than the lead; other_lead: another lead of the
    visitor took the credit.
    """
    won = distinct_leads(leads).filter(F.col("status_id") == won_status)
    credited = attributed.filter(F.col("lead_id").isNotNull()).select("lead_id")
    missed = won.join(credited, "lead_id", "left_anti")
    winner_day = attributed.select(
        F.col("visitor_id").alias("_v"), F.to_date("visit_date").alias("_win_day")
    )
    judged = missed.join(winner_day, missed.visitor_id == winner_day._v, "left")
    reason = (
        F.when(F.col("_v").isNull(), F.lit("no_paid_visit"))
        .when(F.col("_win_day") > F.to_date("created_at"), F.lit("later_visit"))
        .otherwise(F.lit("other_lead"))
    )
    return judged.select("lead_id", "visitor_id", "amount", "created_at", reason.alias("reason"))


def visits_before(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per lead: distinct prior visits, paid ones, first visit and hours since.

    Running sums per visitor split by day (``running_totals``): no visit x lead
    pairs are formed and a very active cookie is spread over its days.
    """
    unique = distinct_leads(leads)
    keyed = unique.filter(F.col("visitor_id").isNotNull()).select("lead_id", "visitor_id", "created_at")
    visits = visits_of(sessions, keyed.select("visitor_id")).distinct()
    instants = visits.groupBy("visitor_id", F.col("visit_date").alias("_pt")).agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(is_paid("medium"), 1)).alias("_paid")
    )
    asks = keyed.select("visitor_id", "lead_id", F.col("created_at").alias("_qt"))
    counted = asof.running_totals(instants, asks, "visitor_id", ["_n", "_paid"], carry=["lead_id"])
    first = visits.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    per_lead = keyed.join(counted, "lead_id", "left").join(first, "visitor_id", "left")
    first_visit = F.when(F.col("_first") <= F.col("created_at"), F.col("_first"))
    hours = lag_micros(first_visit, F.col("created_at")) / F.lit(3_600_000_000.0)
    return per_lead.select(
        "lead_id",
        "visitor_id",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("visits"),
        F.coalesce("_paid", F.lit(0)).cast("bigint").alias("paid_visits"),
        first_visit.alias("first_visit"),
        hours.cast("double").alias("hours_since_first_visit"),
    )

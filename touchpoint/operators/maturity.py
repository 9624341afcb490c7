"""How a visit day's attributed figures settle as later visits and leads arrive.

A visitor counts for a day as long as no later day with a paid visit has taken
the credit over, and its lead counts from the day the lead was created. So one
row per visitor and day, with the day the credit was lost and the day the lead
came, holds the figures of every past date at once: nothing is attributed anew
for each age. Visits and leads are cut to one row per visitor and day before
the only ordering, which is bounded by the calendar even for a crawler.

The same rows give a revenue forecast that allows for how young each day still
is when it is looked at, and the test of that forecast on known days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import WON_STATUS, is_paid, wall_clock_micros
from touchpoint.operators.attribution import first_lead_per_day

#: Days after a visit day at which its figures are reported.
AGES = (0, 1, 3, 7, 14, 28)


def credited_days(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """One row per visitor and day with a paid visit.

    ``last_visit`` is the day's latest paid visit, ``source`` that visit's
    source, ``lost_on`` the next day with one (null if none), and ``lead`` the visitor's first lead created on
    or after the day, with ``lead_day`` (both null if none).
    """
    latest = F.struct(-wall_clock_micros("visit_date"), F.col("source").isNull(), "source")
    visits = (
        sessions.filter(is_paid("medium"))
        .groupBy("visitor_id", F.to_date("visit_date").alias("day"))
        .agg(F.max("visit_date").alias("last_visit"), F.min_by("source", latest).alias("source"))
    )
    firsts = first_lead_per_day(leads)
    lead = F.struct(*[c for c in firsts.columns if not c.startswith("_")])
    firsts = firsts.select(F.col("_lead_visitor").alias("visitor_id"), F.col("_lead_day").alias("day"), lead.alias("lead"))
    days = (
        visits.unionByName(firsts, allowMissingColumns=True)
        .groupBy("visitor_id", "day")
        .agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("last_visit", "source", "lead")])
    )
    onward = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    later = Window.partitionBy("visitor_id").orderBy("day").rowsBetween(1, Window.unboundedFollowing)
    return days.select(
        "visitor_id",
        "day",
        "last_visit",
        "source",
        F.first(F.when(F.col("last_visit").isNotNull(), F.col("day")), ignorenulls=True).over(later).alias("lost_on"),
        F.first("lead", ignorenulls=True).over(onward).alias("lead"),
        F.first(F.when(F.col("lead").isNotNull(), F.col("day")), ignorenulls=True).over(onward).alias("lead_day"),
    ).filter(F.col("last_visit").isNotNull())


def funnel_by_age(sessions: DataFrame, leads: DataFrame, ages: Sequence[int] = AGES, won_status: int = WON_STATUS) -> DataFrame:
    """Visitors, leads, purchases and revenue per visit day, as known ``age`` days after it.

    An age is reported once the visits reach that far. Counts are 0 when later
    visits have taken all credit away; revenue is null without an amount.
    """
    beyond = max(ages, default=0) + 1
    days_until = lambda day: F.least(F.coalesce(F.date_diff(day, "day"), F.lit(beyond)), F.lit(beyond))
    lead = F.col("lead")
    # At most (ages + 1)^2 rows per day are left to be spread over the ages.
    settled = (
        credited_days(sessions, leads)
        .groupBy(F.col("day").alias("visit_day"), days_until("lost_on").alias("lost_after"), days_until("lead_day").alias("lead_after"))
        .agg(
            F.count("visitor_id").alias("visitors"),
            F.count(F.when(F.col("last_visit") <= lead["created_at"], lead["lead_id"])).alias("leads"),
            F.count(F.when(lead["status_id"] == won_status, lead["closing_reason"])).alias("purchases"),
            F.sum(lead["amount"]).alias("amount"),
        )
    )
    credited = F.col("lost_after") > F.col("age")
    with_lead = credited & (F.col("lead_after") <= F.col("age"))
    total = lambda column, counted: F.coalesce(F.sum(F.when(counted, F.col(column))), F.lit(0))
    last_day = sessions.agg(F.max(F.to_date("visit_date"))).scalar()
    return (
        settled.withColumn("age", F.explode(F.array(*[F.lit(age) for age in ages]).cast("array<int>")))
        .groupBy("visit_day", "age")
        .agg(
            total("visitors", credited).alias("visitors_count"),
            total("leads", with_lead).alias("leads_count"),
            total("purchases", with_lead).alias("purchases_count"),
            F.sum(F.when(with_lead, F.col("amount"))).alias("revenue"),
        )
        .filter(F.date_add("visit_day", F.col("age")) <= last_day)
    )


def forecast_backtest(sessions: DataFrame, leads: DataFrame, horizon: int = 14) -> DataFrame:
    """The revenue forecast for the last ``horizon`` days, made from what was known before them.

    Revenue of a day grows while leads arrive and shrinks when visitors come
    back through a later click. Both are taken per visitor, source and age, from
    all earlier days old enough to show them. A day's forecast adds up these
    changes to the age it has reached when the visits end, for as many visitors
    as the source had on a day of the last known week. Beside it stand the day's
    actual revenue and the plain daily average of the source.
    """
    day_of_visit = F.to_date("visit_date")
    cutoff, age = F.col("cutoff"), lambda day: F.date_diff(day, "day")
    amount = F.col("lead")["amount"]
    days = credited_days(sessions, leads).withColumn("cutoff", F.date_sub(sessions.agg(F.max(day_of_visit)).scalar(), horizon))
    past = F.col("day") <= cutoff
    lost = past & (F.col("lost_on") <= cutoff)
    credited = past & F.coalesce(F.col("lost_on") > cutoff, F.lit(True))
    came = past & (F.col("lead_day") <= cutoff) & F.coalesce(F.col("lead_day") < F.col("lost_on"), F.lit(True))
    total = lambda counted, value=amount: F.coalesce(F.sum(F.when(counted, value)), F.lit(0))
    sources = days.groupBy(F.col("source").alias("utm_source"), "cutoff").agg(
        F.count(F.when(credited, 1)).alias("credited"),
        total(credited & (F.col("lead_day") <= cutoff)).alias("known"),
        F.array(*[total((age(cutoff) == -ahead) & F.col("lost_on").isNull()) for ahead in range(1, horizon + 1)]).alias("actual"),
        F.array(*[total(came & (age("lead_day") == k)) - total(came & lost & (age("lost_on") == k)) for k in range(horizon)]).alias("change"),
        F.array(*[F.count(F.when(age(cutoff) >= k, 1)) for k in range(horizon)]).alias("visitors"),
        F.count(F.when(past & (age(cutoff) < 7), 1)).alias("recent"),
    )
    history = F.date_diff("cutoff", sessions.agg(F.min(day_of_visit)).scalar()) + 1
    by_age = F.zip_with("change", "visitors", lambda change, visitors: F.when(visitors > 0, change / visitors).otherwise(0.0))
    daily_visitors = F.col("recent") / F.least("history", F.lit(7))
    reached = F.slice("change", 1, horizon - F.col("place"))
    return (
        sources.filter(F.col("credited") > 0)
        .withColumn("history", history)
        .withColumn("change", by_age)
        .select("*", F.posexplode("actual").alias("place", "actual_revenue"))
        .select(
            "utm_source",
            F.date_add("cutoff", F.col("place") + 1).alias("visit_day"),
            "actual_revenue",
            (F.col("known") / F.col("history")).alias("average_revenue"),
            F.greatest(F.lit(0.0), daily_visitors * F.aggregate(reached, F.lit(0.0), lambda a, b: a + b)).alias("forecast_revenue"),
        )
    )

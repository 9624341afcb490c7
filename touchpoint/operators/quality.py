"""Input checks: schema validation, null counts, repeats, bots, bad lead rows.

All checks are single-pass aggregations (partial aggregation before the
shuffle), so a hot cookie or a hot day costs one row per map partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchpoint.functions.columns import clean_tag, is_paid
from touchpoint.functions.membership import possibly_among, unused_prefix
from touchpoint.operators.sizing import dealt_out, tasks_for


class SchemaMismatch(ValueError):
    """A column the reports read is missing or has another type."""


def check_columns(df: DataFrame, table: str, required: Mapping[str, T.DataType]) -> None:
    """Fail, naming table and column, if a required column is absent or mistyped."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    for column, expected in required.items():
        if column not in actual:
            raise SchemaMismatch(f"{table}.{column} is missing")
        if actual[column] != expected:
            raise SchemaMismatch(
                f"{table}.{column} has type {actual[column].simpleString()}, expected {expected.simpleString()}"
            )


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per column: total rows and rows where that column is null (one scan)."""
    aggs = [F.count(F.lit(1)).alias("_total")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(f"_null_{i}") for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', _null_{i}" for i, c in enumerate(columns))
    return wide.select(
        F.lit(table).alias("table_name"),
        F.col("_total").alias("total_rows"),
        F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)"),
    ).select("table_name", "column_name", "total_rows", F.col("null_rows").cast("bigint"))


def export_faults(df: DataFrame, table: str, required: Mapping[str, T.DataType], never_null: list[str], copies_of: str | None = None) -> dict[str, int]:
    """What is wrong with a table as stored, as the number of faults per check.

    ``columns`` are missing or mistyped; ``rows`` is 1 for an empty table;
    ``values`` are rows with a null that makes them useless; ``<table>_copies``
    are values of ``copies_of`` whose rows differ although they should be copies.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    useless = F.lit(False)
    for column in never_null:
        if column in stored:
            useless = useless | F.col(column).isNull()
    rows, nulls = df.agg(F.count(F.lit(1)), F.count_if(useless)).first()
    faults = {"columns": sum(stored.get(c) != kind for c, kind in required.items()), "rows": int(rows == 0), "values": nulls}
    if copies_of:
        differing = df.filter(F.col(copies_of).isNotNull()).distinct().groupBy(copies_of).count().filter("count > 1") if copies_of in stored else None
        faults[f"{table.rstrip('s')}_copies"] = differing.count() if differing else 0
    return faults


def duplicate_rows_per_day(sessions: DataFrame) -> DataFrame:
    """Total, distinct and repeated visit rows per calendar day.

    Copies of a row have the same hash. Only the hashes are grouped over the
    whole table; of the rows, just those whose hash comes again are moved and
    compared in full.
    """
    tasks = tasks_for(sessions)
    row_hash = f"{unused_prefix(sessions)}row_hash"
    hashed = sessions.withColumn(row_hash, F.xxhash64(*sessions.columns))
    repeated = dealt_out(hashed.select(row_hash), tasks, row_hash).groupBy(row_hash).count().filter("count > 1")
    suspects = possibly_among(hashed, row_hash, repeated, "_suspect").filter("_suspect").select(*sessions.columns)
    per_row = dealt_out(suspects, tasks, "visitor_id", "visit_date").groupBy(*sessions.columns).agg(
        (F.count(F.lit(1)) - 1).alias("_repeats")
    )

    day = F.to_date("visit_date").alias("visit_day")
    totals = sessions.groupBy(day).agg(F.count(F.lit(1)).alias("_rows"), F.lit(0).cast("bigint").alias("_repeats"))
    repeats = per_row.groupBy(day).agg(F.lit(0).cast("bigint").alias("_rows"), F.sum("_repeats").alias("_repeats"))
    return totals.unionByName(repeats).groupBy("visit_day").agg(
        F.sum("_rows").alias("total_rows"),
        (F.sum("_rows") - F.sum("_repeats")).alias("distinct_rows"),
        F.sum("_repeats").alias("repeated_rows"),
    )


def bot_visitors(sessions: DataFrame, max_daily_visits: int = 50) -> DataFrame:
    """Cookies with more than ``max_daily_visits`` visits on some calendar day."""
    daily = sessions.groupBy("visitor_id", F.to_date("visit_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(is_paid("medium"), 1)).alias("paid"),
    )
    per_visitor = daily.groupBy("visitor_id").agg(
        F.max("visits").alias("peak_day_visits"),
        F.sum("visits").alias("total_visits"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("paid").alias("_paid"),
    )
    return per_visitor.filter(F.col("peak_day_visits") > max_daily_visits).select(
        "visitor_id",
        "peak_day_visits",
        "total_visits",
        "active_days",
        (F.col("_paid") / F.col("total_visits")).cast("double").alias("paid_share"),
    )


def without_visitors(sessions: DataFrame, flagged: DataFrame) -> DataFrame:
    """Sessions rows whose cookie is not in ``flagged`` (an anti join)."""
    return sessions.join(flagged.select("visitor_id"), "visitor_id", "left_anti")


def quarantine_reason() -> F.Column:
    """Why a lead export row cannot be attributed or valued (null when clean)."""
    return (
        F.when(F.col("visitor_id").isNull(), F.lit("no_visitor"))
        .when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(
            F.col("lead_id").isNull() | ~F.col("lead_id").rlike(r"\A[0-9]+\z"),
            F.lit("bad_lead_id"),
        )
    )


def split_leads(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reason``), each row judged alone."""
    judged = leads.withColumn("reason", quarantine_reason())
    clean = judged.filter(F.col("reason").isNull()).drop("reason")
    bad = judged.filter(F.col("reason").isNotNull())
    return clean, bad


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id; rows sharing a lead_id are copies, so any one is kept.

    Aggregating with ``first`` keeps partial aggregation before the shuffle.
    """
    cols = [c for c in leads.columns if c != "lead_id"]
    return leads.groupBy("lead_id").agg(*[F.first(c).alias(c) for c in cols]).select(*leads.columns)


def orphan_leads(leads: DataFrame, sessions: DataFrame) -> DataFrame:
    """Distinct leads whose visitor is null or never appears in the visit log."""
    visitors = sessions.select("visitor_id").distinct()
    unique = distinct_leads(leads)
    return unique.join(visitors, "visitor_id", "left_anti").select(
        "lead_id", "visitor_id", "created_at", "amount", "status_id"
    )


def _tags(df: DataFrame, columns: tuple[str, str, str]) -> DataFrame:
    """The three UTM tags of each row as (field, raw) rows, from one scan."""
    fields = ("source", "medium", "campaign")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("raw")) for f, c in zip(fields, columns)])
    return df.select(F.inline(pairs))


def tag_variants(sessions: DataFrame, feeds: list[DataFrame]) -> DataFrame:
    """UTM tags written several ways across visits and spend feeds."""
    tags = _tags(sessions, ("source", "medium", "campaign"))
    for feed in feeds:
        tags = tags.unionByName(_tags(feed, ("utm_source", "utm_medium", "utm_campaign")))
    # Count rows per raw spelling first: partial aggregation keeps this cheap.
    per_spelling = tags.filter(F.col("raw").isNotNull()).groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    canonical = F.lower(F.regexp_replace("raw", r"(?U)^\s+|\s+$", ""))
    grouped = per_spelling.groupBy("field", canonical.alias("canonical")).agg(
        F.count(F.lit(1)).alias("variants"),
        F.sort_array(F.collect_list("raw")).alias("spellings"),
        F.sum("rows").alias("rows"),
    )
    return grouped.filter(F.col("variants") >= 2).select("field", "canonical", "variants", "spellings", "rows")


def clean_sessions_tags(sessions: DataFrame) -> DataFrame:
    """Sessions with source, medium and campaign trimmed and lower-cased."""
    return sessions.withColumns({c: clean_tag(c) for c in ("source", "medium", "campaign")})

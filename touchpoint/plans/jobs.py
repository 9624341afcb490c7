"""Batch jobs that write tables.

Each job reads its inputs with declared schemas, builds its result, publishes
it as a new table version (a rerun replaces and never appends; a stopped run
leaves the previous version in place), and returns the table as written.
Tables are written under ``root`` (the cluster's warehouse by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.operators import history, lag, metrics, quality, spend, touches, traffic
from touchpoint.operators.sizing import in_ranges, tasks_for
from touchpoint.plans import core
from touchpoint.plans.reference import reference_sql
from touchpoint.sources.csv import read_csv, write_csv
from touchpoint.sources.readers import TABLE_SCHEMAS, read_ad_feeds, read_as_stored, read_inputs, read_leads, read_sessions, read_table
from touchpoint.sources.schemas import MART_SCHEMA, NEVER_NULL_COLUMNS, REQUIRED_COLUMNS
from touchpoint.sources.tables import new_version_path, output_root, publish_partitioned, publish_table, publish_together, write_version


def write_visitor_mart(spark: SparkSession, folder: str, root: str, name: str = "last_paid_click_mart") -> DataFrame:
    """Write the last-paid-click visitor mart, largest deal first.

    The rows are range-partitioned by the report order before writing, so the
    part files, taken in name order, hold the rows in that order.
    """
    mart = attr.visitor_mart(core.paid_click_attribution(spark, folder))
    publish_table(mart, name, root)
    return spark.read.table(name).orderBy(*attr.mart_order())


def write_campaign_mart(spark: SparkSession, folder: str, root: str, name: str = "campaign_spend_mart") -> DataFrame:
    """Write the daily campaign mart with spend attached, highest revenue first."""
    mart = core.campaign_mart(spark, folder).orderBy(*fun.campaign_mart_order())
    publish_table(mart, name, root)
    return spark.read.table(name).orderBy(*fun.campaign_mart_order())


def last_paid_click_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The visitor mart job, writing into the warehouse."""
    return write_visitor_mart(spark, folder, output_root(spark))


def campaign_spend_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The campaign mart job, writing into the warehouse."""
    return write_campaign_mart(spark, folder, output_root(spark))


def export_mart_csv(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Write the visitor mart as CSV into a new folder and read it back."""
    mart = attr.visitor_mart(core.paid_click_attribution(spark, folder))
    path = new_version_path(root, "last_paid_click_mart_csv")
    write_csv(mart, path)
    return read_csv(spark, path, MART_SCHEMA)


def mart_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV export job, writing into the warehouse folder."""
    return export_mart_csv(spark, folder, output_root(spark))


def quarantine_leads(spark: SparkSession, folder: str, root: str,
                     clean_name: str = "clean_leads", bad_name: str = "quarantined_leads") -> DataFrame:
    """Write clean and quarantined lead rows to their own tables; return the quarantined."""
    clean, bad = quality.split_leads(read_leads(spark, folder))
    publish_table(clean, clean_name, root)
    publish_table(bad, bad_name, root)
    return spark.read.table(bad_name)


def lead_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_leads(spark, folder, output_root(spark))


def ingest_leads(spark: SparkSession, folder: str, root: str, name: str = "crm_leads") -> DataFrame:
    """Write one row per lead_id, dropping repeated export lines."""
    unique = quality.distinct_leads(read_leads(spark, folder)).select(
        "lead_id", "visitor_id", "amount", "created_at", "closing_reason", "learning_format", "status_id"
    )
    publish_table(unique, name, root)
    return spark.read.table(name)


def lead_ingest_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_leads(spark, folder, output_root(spark))


def ingest_spend(spark: SparkSession, folder: str, root: str, name: str = "ad_spend") -> DataFrame:
    """Write both spend feeds as one table with the feed of origin."""
    publish_table(spend.tagged_feeds(read_ad_feeds(spark, folder)), name, root)
    return spark.read.table(name)


def spend_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_spend(spark, folder, output_root(spark))


REPORTS = (
    "last_paid_click_mart",
    "campaign_spend_mart",
    "top_campaign_days",
    "source_conversion_report",
    "source_unit_economics",
    "won_lead_lag_p90",
)


def run_reports(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Build every mart and dashboard table in one run; return rows written per output.

    The visitor mart is written first and the funnel is computed once from the
    written rows, so the attribution runs once for all reports. Only when all
    six outputs are written are the tables switched to them, together: a
    stopped or repeated run never leaves a partial, doubled or mixed state.
    """
    inputs = read_inputs(spark, folder)
    paths = {}
    mart = attr.visitor_mart(attr.last_paid_click(inputs.sessions, inputs.leads))
    paths["last_paid_click_mart"] = write_version(mart, "last_paid_click_mart", root)
    funnel = fun.daily_funnel(spark.read.parquet(paths["last_paid_click_mart"])).checkpoint()
    spend_rows = fun.daily_ad_spend(inputs.feeds)
    mart = fun.attach_spend(funnel, spend_rows, "left")
    paths["campaign_spend_mart"] = write_version(mart.orderBy(*fun.campaign_mart_order()), "campaign_spend_mart", root)
    written_mart = spark.read.parquet(paths["campaign_spend_mart"])
    paths["top_campaign_days"] = write_version(fun.top_campaigns(written_mart, 15), "top_campaign_days", root)
    rates = metrics.conversion_rates(funnel, by=["utm_source"]).select(
        F.col("utm_source").alias("source"), "visitors_count", "leads_count",
        "conversion_from_click_to_lead", "conversion_from_lead_to_payment",
    )
    paths["source_conversion_report"] = write_version(rates, "source_conversion_report", root)
    econ = metrics.unit_economics(fun.attach_spend(funnel, spend_rows, "inner"), by=["utm_source"]).select(
        "utm_source", "cpu", "cpl", "cppu", "roi"
    )
    paths["source_unit_economics"] = write_version(econ, "source_unit_economics", root)
    lags = lag.lead_lag(attr.last_any_click(inputs.sessions, inputs.leads))
    paths["won_lead_lag_p90"] = write_version(lag.lag_cutoff(lags), "won_lead_lag_p90", root)
    publish_together(spark, paths)
    counts = [
        spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"
        )
        for name in REPORTS
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def attribution_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports(spark, folder, output_root(spark))


def run_reports_if_sound(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Check a new export of the four tables; rebuild the reports only if nothing is wrong with it.

    All checks run, also when some fail, and are returned. A faulty export
    leaves every earlier output as it was.
    """
    checks = []
    for table in TABLE_SCHEMAS:
        kind = "ads" if table.endswith("_ads") else table
        copies_of = "lead_id" if table == "leads" else None
        faults = quality.export_faults(read_as_stored(spark, folder, table), table, REQUIRED_COLUMNS[kind], NEVER_NULL_COLUMNS[kind], copies_of)
        checks += [(table, check, count, count == 0) for check, count in faults.items()]
    if all(passed for *_, passed in checks):
        run_reports(spark, folder, root)
    return spark.createDataFrame(checks, "table_name string, check_name string, faults long, passed boolean")


def gated_reports_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_reports_if_sound(spark, folder, output_root(spark))


def report_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows each of the six reports must have, by one SQL statement over the raw tables.

    It reads nothing that a run has written, so comparing it with what a run
    returned finds rows that the run lost or doubled.
    """
    return spark.sql(reference_sql("report_row_counts"), **{name: read_table(spark, folder, name) for name in TABLE_SCHEMAS})


def write_spend_ledger(spark: SparkSession, folder: str, root: str, name: str = "true_spend_ledger") -> DataFrame:
    """Write one spend figure per ad and day, free of repeated lines and second reports."""
    publish_table(spend.spend_ledger(read_ad_feeds(spark, folder)), name, root)
    return spark.read.table(name)


def true_spend_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return write_spend_ledger(spark, folder, output_root(spark))


def write_credit_history(spark: SparkSession, folder: str, root: str, name: str = "paid_credit_history") -> DataFrame:
    """Write the periods in which each campaign held a visitor's last-paid-click credit."""
    publish_table(history.credit_periods(read_sessions(spark, folder)), name, root)
    return spark.read.table(name)


def paid_credit_history(spark: SparkSession, folder: str) -> DataFrame:
    return write_credit_history(spark, folder, output_root(spark))


def write_visit_log(spark: SparkSession, folder: str, root: str, name: str = "visit_log") -> DataFrame:
    """Write each visit once, in one folder per visit day, however late it arrived.

    Rows are spread by ranges of day and visitor, so a day is written by as
    many tasks as its size needs and by no others.
    """
    sessions = read_sessions(spark, folder)
    log = traffic.visit_log(sessions)
    return publish_partitioned(in_ranges(log, tasks_for(sessions), "visit_day", "visitor_id", "visit_date"), name, root, ["visit_day"])


def visit_log_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return write_visit_log(spark, folder, output_root(spark))


def export_offline_conversions(spark: SparkSession, folder: str, root: str, name: str = "offline_conversions") -> DataFrame:
    """Write every sale with the id of the click that earned it, in one folder per ad platform."""
    inputs = read_inputs(spark, folder)
    return publish_partitioned(touches.click_conversions(inputs.sessions, inputs.leads), name, root, ["platform"])


def offline_conversion_export(spark: SparkSession, folder: str) -> DataFrame:
    return export_offline_conversions(spark, folder, output_root(spark))

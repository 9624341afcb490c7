"""Table-writing jobs: exact contents, replacement on rerun, written order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import data_folder
from tests.edge_data import write_edge_tables
from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.plans import core, jobs
from touchpoint.plans.incremental import merge_visitor_batch, refresh_daily_funnel
from touchpoint.sources.readers import read_leads, read_sessions
from touchpoint.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA
from touchpoint.sources.tables import publish_table, publish_together, table_exists, table_location, write_version

SF = "sf0.01"


def test_visitor_mart_is_replaced_and_ordered(spark, scratch):
    root = os.path.join(scratch, "jobs-mart")
    folder = data_folder(SF)
    first = jobs.write_visitor_mart(spark, folder, root)
    again = jobs.write_visitor_mart(spark, folder, root)
    expected = core.paid_click_attribution(spark, folder).collect()
    assert again.count() == first.count() == len(expected)
    assert_same_rows(again.collect(), expected)
    # Part files in name order hold the rows in report order.
    location = spark.sql("DESCRIBE TABLE EXTENDED last_paid_click_mart").filter("col_name = 'Location'").collect()[0][1]
    files = sorted(f for f in os.listdir(location.replace("file:", "")) if f.endswith(".parquet"))
    rows = []
    for f in files:
        rows.extend(spark.read.parquet(os.path.join(location.replace("file:", ""), f)).collect())
    ordered = spark.createDataFrame(rows, again.schema).collect()
    assert [tuple(r) for r in ordered] == [tuple(r) for r in again.collect()]


def test_campaign_mart_job_matches_reference(spark, scratch):
    folder = data_folder(SF)
    out = jobs.write_campaign_mart(spark, folder, os.path.join(scratch, "jobs-campaign"))
    expected = core.campaign_mart(spark, folder).collect()
    assert_same_rows(out.collect(), expected)


def test_csv_export_round_trip(spark, scratch):
    folder = data_folder("odd")
    back = jobs.export_mart_csv(spark, folder, os.path.join(scratch, "jobs-csv"))
    original = core.paid_click_attribution(spark, folder)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_reports_run_counts_and_rerun(spark, scratch):
    folder = data_folder(SF)
    root = os.path.join(scratch, "jobs-run")
    first = {r["report"]: r["row_count"] for r in jobs.run_reports(spark, folder, root).collect()}
    second = {r["report"]: r["row_count"] for r in jobs.run_reports(spark, folder, root).collect()}
    assert first == second
    assert first["top_campaign_days"] == 15
    assert first["won_lead_lag_p90"] == 1
    assert first["last_paid_click_mart"] == core.paid_click_attribution(spark, folder).count()
    assert spark.read.table("source_conversion_report").count() == first["source_conversion_report"]


def test_quarantine_splits_every_row(spark, scratch):
    folder = data_folder("odd")
    bad = jobs.quarantine_leads(spark, folder, os.path.join(scratch, "jobs-q"))
    clean = spark.read.table("clean_leads")
    assert bad.count() + clean.count() == read_leads(spark, folder).count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"no_visitor", "no_amount", "bad_lead_id"}


def test_partition_refresh_rewrites_only_changed_days(spark, scratch):
    folder = data_folder(SF)
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    name, root = "funnel_refresh_test", os.path.join(scratch, "jobs-refresh")
    early = F.to_date("visit_date") < F.lit("2025-04-16")
    refresh_daily_funnel(spark, sessions.filter(early), leads, name, root)
    changed = refresh_daily_funnel(spark, sessions, leads, name, root)
    assert changed, "new visits must change some days"
    assert refresh_daily_funnel(spark, sessions, leads, name, root) == []
    expected = core.daily_funnel(spark, folder).collect()
    table = spark.read.table(name).select(
        "visit_date", "utm_source", "utm_medium", "utm_campaign", "visitors_count", "leads_count",
        "purchases_count", "revenue",
    )
    assert_same_rows(table.collect(), expected)


def test_visitor_merge_is_idempotent_and_exact(spark, scratch):
    folder = data_folder("sf0.001")
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    name, root = "visitor_merge_test", os.path.join(scratch, "jobs-merge")
    cut = F.to_date("visit_date") < F.lit("2025-04-15")
    merge_visitor_batch(spark, name, root, sessions.filter(cut), leads, leads)
    merge_visitor_batch(spark, name, root, sessions.filter(~cut), leads.limit(0), leads)
    once = spark.read.table(name).collect()
    merge_visitor_batch(spark, name, root, sessions.filter(~cut), leads.limit(0), leads)
    twice = spark.read.table(name).collect()
    expected = attr.last_paid_click(sessions, leads).collect()
    assert sorted(map(tuple, once), key=repr) == sorted(map(tuple, expected), key=repr)
    assert sorted(map(tuple, twice), key=repr) == sorted(map(tuple, expected), key=repr)


def test_visitor_merge_writes_only_the_visitors_of_its_batch(spark, scratch):
    # Made-up visits: "a" and "b" on the first day, "b" again on the second, "c" and an unpaid one of "a" on the third.
    visits = [("a", 1, "cpc"), ("b", 1, "cpc"), ("b", 2, "cpm"), ("c", 3, "cpc"), ("a", 3, "organic")]
    sessions = spark.createDataFrame([(v, dt.datetime(2025, 4, day), "/", "vk", medium, None, None) for v, day, medium in visits], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([("b", "1", 10, dt.datetime(2025, 4, 1, 9), None, None, 142), ("c", "2", 20, dt.datetime(2025, 4, 5), None, None, 142)], LEADS_SCHEMA)
    name, root = "visitor_merge_changes", os.path.join(scratch, "jobs-merge-changes")
    seen, written = set(), []
    for day in (1, 2, 3):
        merge_visitor_batch(spark, name, root, sessions.filter(F.dayofmonth("visit_date") == day), leads.limit(0), leads, compact_every=2)
        new = set(os.listdir(f"{root}/{name}")) - seen
        written.append(sorted("".join(sorted(r["visitor_id"] for r in spark.read.parquet(f"{root}/{name}/{folder}").collect())) for folder in new))
        seen |= new
    # The third merge also writes the whole mart as one.
    assert written == [["ab"], ["b"], ["abc", "c"]]
    expected = attr.last_paid_click(sessions, leads).collect()
    assert sorted(map(tuple, spark.read.table(name).collect()), key=repr) == sorted(map(tuple, expected), key=repr)


def test_visitor_merge_reads_new_leads_once(spark, scratch):
    # Made-up rows: a visit without a visitor, a visit that comes twice, leads with and without a visit in the batch.
    visits = [("a", 1), ("b", 1), ("b", 1), (None, 1), ("b", 2)]
    sessions = spark.createDataFrame([(v, dt.datetime(2025, 4, day), "/", "vk", "cpc", None, None) for v, day in visits], SESSIONS_SCHEMA)
    leads = spark.createDataFrame([(v, str(i), 10, dt.datetime(2025, 4, 2, 9), None, None, 142) for i, v in enumerate(["a", "a", "b", None, "unseen"])], LEADS_SCHEMA)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    name, root = "visitor_merge_reads", os.path.join(scratch, "jobs-merge-reads")
    first, second = (sessions.filter(F.dayofmonth("visit_date") == day) for day in (1, 2))
    merge_visitor_batch(spark, name, root, first, leads.limit(0), leads.limit(0))
    merge_visitor_batch(spark, name, root, second, leads.mapInArrow(counted, LEADS_SCHEMA), leads)
    assert rows_read.value == leads.count()
    expected = attr.last_paid_click(sessions, leads).collect()
    assert sorted(map(tuple, spark.read.table(name).collect()), key=repr) == sorted(map(tuple, expected), key=repr)


def test_partition_refresh_keeps_untouched_days(spark, scratch):
    folder = data_folder("sf0.001")
    sessions, leads = read_sessions(spark, folder), read_leads(spark, folder)
    name, root = "funnel_refresh_small", os.path.join(scratch, "jobs-refresh-small")
    refresh_daily_funnel(spark, sessions, leads, name, root)
    # One made-up paid visit moves a single visitor to a new, later day.
    mover = attr.last_paid_click(sessions, leads).orderBy("visitor_id").limit(1)
    extra = mover.select(
        "visitor_id",
        F.lit("2025-05-20 10:00:00").cast("timestamp_ntz").alias("visit_date"),
        F.lit("https://example.test/").alias("landing_page"),
        F.lit("test-source").alias("source"),
        F.lit("cpc").alias("medium"),
        F.lit("test-campaign").alias("campaign"),
        F.lit(None).cast("string").alias("content"),
    )
    more = sessions.unionByName(extra)
    changed = refresh_daily_funnel(spark, more, leads, name, root)
    assert len(changed) == 2
    want = fun.daily_funnel(attr.last_paid_click(more, leads))
    got = spark.read.table(name).select(*want.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_faulty_export_leaves_every_report_as_it_was(spark, scratch):
    good, bad, root = (os.path.join(scratch, name) for name in ("gate-good", "gate-bad", "gate-root"))
    write_edge_tables(spark, good)
    checks = jobs.run_reports_if_sound(spark, good, root)
    assert checks.count() == 13 and checks.filter("not passed").count() == 0
    before = {name: (table_location(spark, name), spark.read.table(name).collect()) for name in jobs.REPORTS}

    # The bad export is made up: a missing column, an empty feed, null ids, and a lead whose copies differ.
    spark.read.parquet(f"{good}/sessions.parquet").drop("campaign").withColumn("source", F.when(F.col("visitor_id") != "a", F.col("source"))).write.parquet(f"{bad}/sessions.parquet")
    leads = read_leads(spark, good)
    leads.union(leads.filter("lead_id = '001'").withColumn("amount", F.lit(1).cast("long"))).union(leads.limit(3)).write.parquet(f"{bad}/leads.parquet")
    spark.read.parquet(f"{good}/ya_ads.parquet").withColumn("daily_spent", F.col("daily_spent").cast("int")).write.parquet(f"{bad}/ya_ads.parquet")
    spark.read.parquet(f"{good}/vk_ads.parquet").limit(0).write.parquet(f"{bad}/vk_ads.parquet")
    faults = {(r["table_name"], r["check_name"]): r["faults"] for r in jobs.run_reports_if_sound(spark, bad, root).collect() if not r["passed"]}
    assert faults == {("sessions", "columns"): 1, ("sessions", "values"): 3, ("leads", "lead_copies"): 1, ("ya_ads", "columns"): 1, ("vk_ads", "rows"): 1}
    assert {name: (table_location(spark, name), spark.read.table(name).collect()) for name in jobs.REPORTS} == before


def test_tables_switch_together_or_not_at_all(spark, scratch):
    root = os.path.join(scratch, "together")
    old, new = spark.range(1), spark.range(2)
    publish_table(old, "together_one", root)
    paths = {"together_one": write_version(new, "together_one", root), "together_two": write_version(new, "together_two", root), "not a name": "nowhere"}
    with pytest.raises(Exception):
        publish_together(spark, paths)
    assert spark.read.table("together_one").count() == 1 and not table_exists(spark, "together_two")


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_row_counts_of_a_run_equal_the_statement(spark, scratch, folder):
    run = jobs.run_reports(spark, data_folder(folder), os.path.join(scratch, f"jobs-counts-{folder}")).collect()
    assert_same_rows(jobs.report_row_counts(spark, data_folder(folder)).collect(), run)


def test_visit_log_reads_only_the_days_asked_for(spark, scratch):
    log = jobs.write_visit_log(spark, data_folder(SF), os.path.join(scratch, "jobs-log"))
    assert log.agg(F.sum("copies")).first()[0] == read_sessions(spark, data_folder(SF)).count()
    one_day = log.filter("visit_day = DATE'2025-04-03'")
    assert one_day.count() > 0 and "PartitionFilters: [isnotnull(visit_day" in one_day._jdf.queryExecution().toString()
    assert_same_rows(attr.last_paid_click(log, read_leads(spark, data_folder(SF))).collect(), core.paid_click_attribution(spark, data_folder(SF)).collect())

"""Streaming jobs: visit files arriving in several batches, with a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_rows
from tests.conftest import data_folder
from touchpoint.plans import core
from touchpoint.plans.reference import reference_sql
from touchpoint.sources.readers import read_sessions
from touchpoint.streaming import jobs as live

SOURCE = "sf0.001"
PARTS = 6


def _single_file(spark, df, staging: str) -> str:
    df.coalesce(1).write.parquet(staging)
    (name,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    return os.path.join(staging, name)


@pytest.fixture(scope="module")
def arrival(spark, scratch):
    """An input folder the job reads, and a function that lands visit file i in it.

    The visits are cut into six files in stored (arrival) order; leads and the
    spend feeds are placed whole.
    """
    folder = data_folder(SOURCE)
    inbox = os.path.join(scratch, "inbox")
    staging = os.path.join(scratch, "inbox-staging")
    os.makedirs(inbox)
    sessions = read_sessions(spark, folder).withColumn("_row", F.monotonically_increasing_id())
    n = sessions.count()
    # A small test table: numbering it in one window is fine here.
    ordered = sessions.withColumn("_i", F.row_number().over(Window.orderBy("_row")) - 1)
    parts = []
    for i in range(PARTS):
        part = ordered.filter((F.col("_i") >= i * n // PARTS) & (F.col("_i") < (i + 1) * n // PARTS)).drop("_row", "_i")
        parts.append(_single_file(spark, part, os.path.join(staging, f"sessions-{i}")))
    for name in ("leads", "ya_ads", "vk_ads"):
        path = _single_file(spark, spark.read.parquet(os.path.join(folder, f"{name}.parquet")),
                            os.path.join(staging, name))
        os.rename(path, os.path.join(inbox, f"{name}.parquet"))

    def land(i: int) -> None:
        os.rename(parts[i], os.path.join(inbox, f"sessions-{i}.parquet"))

    return folder, inbox, land


def test_streams_survive_restart_and_late_files(spark, scratch, arrival):
    folder, inbox, land = arrival
    root = os.path.join(scratch, "live-root")
    for i in range(3):
        land(i)
    first = live.incremental_attribution(spark, inbox, root, target="live_mart_test", max_files_per_trigger=1)
    assert first.count() > 0
    # The job stops; the remaining files arrive; it resumes from its checkpoint.
    for i in range(3, PARTS):
        land(i)
    final = live.incremental_attribution(spark, inbox, root, target="live_mart_test", max_files_per_trigger=1)
    again = live.incremental_attribution(spark, inbox, root, target="live_mart_test", max_files_per_trigger=1)
    expected = core.paid_click_attribution(spark, folder).collect()
    assert_same_rows(final.collect(), expected)
    assert_same_rows(again.collect(), expected)

    funnel = live.streaming_funnel(spark, inbox, root, target="live_funnel_test", max_files_per_trigger=2)
    assert_same_rows(funnel.collect(), core.daily_funnel(spark, folder).collect())

    p90 = live.streaming_lag_p90(spark, inbox, root, target="live_p90_test", max_files_per_trigger=2)
    assert_same_rows(p90.collect(), core.won_lead_lag_p90(spark, folder).collect())

    hourly = live.streaming_hourly_visits(spark, inbox, root, name="hourly_test", max_files_per_trigger=2)
    assert_same_rows(hourly.collect(), duck_rows(folder, reference_sql("streaming_hourly_visits"))[1])

    browsing = live.streaming_sessionization(spark, inbox, root, name="visit_log_test", max_files_per_trigger=2)
    assert_same_rows(browsing.collect(), duck_rows(folder, reference_sql("streaming_visit_sessionization"))[1])

    totals = live.streaming_spend_totals(spark, inbox, root, name="spend_log_test")
    assert_same_rows(totals.collect(), duck_rows(folder, reference_sql("streaming_spend_totals"))[1])


def test_compaction_during_the_stream(spark, scratch, arrival):
    folder, inbox, land = arrival
    root = os.path.join(scratch, "live-compact-root")
    # Every file is its own batch and the winners are compacted every two.
    final = live.incremental_attribution(
        spark, inbox, root, target="live_mart_compacted", max_files_per_trigger=1, compact_every=2
    )
    assert_same_rows(final.collect(), core.paid_click_attribution(spark, folder).collect())
    base = live.WinnerLog(spark, root, "live_mart_compacted")
    again = base.compact()
    assert again.count() == final.count()


def test_streams_start_anew_when_their_progress_is_gone(spark, scratch, monkeypatch):
    folder = data_folder(SOURCE)
    inbox, root, progress = (os.path.join(scratch, name) for name in ("anew", "anew-root", "anew-progress"))
    monkeypatch.setattr(live, "checkpoint_root", lambda _: progress)
    for name in ("leads", "ya_ads", "vk_ads"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{inbox}/{name}.parquet")
    sessions = read_sessions(spark, folder)
    late = F.to_date("visit_date") >= F.lit("2025-04-20")
    sessions.filter(late).write.parquet(f"{inbox}/sessions-late.parquet")
    streams = {
        "mart": lambda: live.incremental_attribution(spark, inbox, root, target="anew_mart"),
        "funnel": lambda: live.streaming_funnel(spark, inbox, root, target="anew_funnel"),
        "p90": lambda: live.streaming_lag_p90(spark, inbox, root, target="anew_p90"),
        "hourly": lambda: live.streaming_hourly_visits(spark, inbox, root, name="anew_hourly"),
        "browsing": lambda: live.streaming_sessionization(spark, inbox, root, name="anew_visits"),
        "spend": lambda: live.streaming_spend_totals(spark, inbox, root, name="anew_spend"),
    }
    for run in streams.values():
        run()
    os.rename(progress, f"{progress}-of-before")  # as if the folder had been emptied
    sessions.filter(~late).write.parquet(f"{inbox}/sessions-early.parquet")
    found = {name: run().collect() for name, run in streams.items()}
    assert_same_rows(found["mart"], core.paid_click_attribution(spark, folder).collect())
    assert_same_rows(found["funnel"], core.daily_funnel(spark, folder).collect())
    assert_same_rows(found["p90"], core.won_lead_lag_p90(spark, folder).collect())
    for name, sql in (("hourly", "streaming_hourly_visits"), ("browsing", "streaming_visit_sessionization"), ("spend", "streaming_spend_totals")):
        assert_same_rows(found[name], duck_rows(folder, reference_sql(sql))[1])


def test_state_store_rank_matches_batch_order(spark):
    # Made-up visits: ties at one instant, nulls in every ordering column and
    # sub-second times around a daylight-saving change of the session zone.
    rows = [
        ("a", "2023-03-12 02:30:00", "vk", "cpc", "x"),
        ("a", "2023-03-12 03:30:00", "vk", "cpc", "x"),
        ("b", "2023-06-01 10:00:00.000001", "b", "cpc", None),
        ("b", "2023-06-01 10:00:00.000001", "a", "cpc", "z"),
        ("b", "2023-06-01 10:00:00", "a", "cpc", "a"),
        ("c", "2023-06-01 10:00:00", None, "cpc", "a"),
        ("c", "2023-06-01 10:00:00", "a", "cpc", None),
        ("c", "2023-06-01 10:00:00", "a", "cpc", "b"),
        ("d", "2023-06-01 10:00:00", "a", "organic", "a"),
        ("d", "2023-05-01 10:00:00", "a", None, "a"),
        ("d", "1969-12-31 23:59:59.5", "a", "cpm", "a"),
        ("e", None, "a", "cpc", "a"),
        ("e", "2023-01-01 00:00:00", "a", "cpc", "a"),
        ("f", "2023-11-05 01:30:00", "a", "cpc", "a"),
        ("f", "2023-11-05 01:29:59", "b", "cpc", "a"),
    ]
    visits = spark.createDataFrame(
        rows, "visitor_id string, visit_date string, source string, medium string, campaign string"
    ).withColumn("visit_date", F.col("visit_date").cast("timestamp_ntz"))
    from touchpoint.operators import attribution as attr

    for paid_only in (True, False):
        expected = attr.credited_visits(visits, paid_only=paid_only).collect()
        got = live.best_visit_updates(visits, paid_only).collect()
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_streams_read_tables_stored_as_directories_and_a_new_checkpoint_loses_nothing(spark, scratch, monkeypatch):
    folder = data_folder(SOURCE)
    inbox, root = os.path.join(scratch, "directories"), os.path.join(scratch, "directories-root")
    for name in ("sessions", "leads"):
        spark.read.parquet(f"{folder}/{name}.parquet").repartition(3).write.parquet(f"{inbox}/{name}.parquet")
    expected = core.paid_click_attribution(spark, folder).collect()
    for checkpoint in ("first", "second"):
        monkeypatch.setattr(live, "checkpoint_root", lambda _, c=checkpoint: os.path.join(scratch, f"directories-{c}"))
        mart = live.incremental_attribution(spark, inbox, root, target="live_directories", max_files_per_trigger=1)
        assert_same_rows(mart.collect(), expected)

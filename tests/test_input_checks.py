"""Faults of an export are reported before any mart is built from it, and names never change a result."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder
from touchpoint.operators.leads import visits_before
from touchpoint.operators.quality import SchemaMismatch
from touchpoint.plans import extended
from touchpoint.sources.schemas import LEADS_SCHEMA, SESSIONS_SCHEMA


@pytest.mark.parametrize(
    ("table", "change", "message"),
    [
        ("sessions", lambda df: df.drop("medium"), r"sessions\.medium is missing"),
        ("leads", lambda df: df.withColumn("status_id", F.col("status_id").cast("int")), r"leads\.status_id has type int"),
    ],
)
def test_validation_names_the_faulty_column(spark, tmp_path, table, change, message):
    folder = data_folder("sf0.001")
    for name in ("sessions", "leads", "ya_ads", "vk_ads"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        (change(df) if name == table else df).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    with pytest.raises(SchemaMismatch, match=message):
        extended.input_validation_report(spark, str(tmp_path))


def test_hours_before_a_lead_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Africa/Cairo")  # clocks there skip an hour at midnight of that day
    try:
        visit = [(f.name, dt.datetime(2025, 4, 24, 23, 30) if f.name == "visit_date" else "v") for f in SESSIONS_SCHEMA]
        sessions = spark.createDataFrame([tuple(v for _, v in visit)], SESSIONS_SCHEMA)
        values = {"visitor_id": "v", "lead_id": "1", "amount": 0, "created_at": dt.datetime(2025, 4, 25, 1, 30), "status_id": 142}
        leads = spark.createDataFrame([tuple(values.get(f.name) for f in LEADS_SCHEMA)], LEADS_SCHEMA)
        assert visits_before(leads, sessions).first()["hours_since_first_visit"] == 2.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

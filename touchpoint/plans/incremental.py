"""Incremental maintenance of the marts without rebuilding them.

* ``refresh_daily_funnel`` keeps the daily funnel in a table partitioned by
  visit day and rewrites only the days whose rows change. A new visit can
  move a visitor's credit from an old day to a new one, so the funnel is
  recomputed and compared with the stored rows; only changed days are
  written (dynamic partition overwrite), and a day that loses all its rows
  is overwritten with nothing.
* ``merge_visitor_batch`` merges a batch of new visits and leads into the
  stored visitor mart keyed by visitor_id. Only visitors touched by the batch
  are recomputed (their stored winning visit against the batch's visits, then
  their leads) and written; the mart is a view of each visitor's newest row.
  Merging the same batch twice gives the same mart.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.operators.ranking import first_per_group
from touchpoint.operators.sizing import visits_of
from touchpoint.sources.schemas import MART_SCHEMA
from touchpoint.sources.tables import new_version_path, table_exists

FUNNEL_VALUE_COLUMNS = ["utm_source", "utm_medium", "utm_campaign", "visitors_count", "leads_count",
                        "purchases_count", "revenue"]


def refresh_daily_funnel(spark: SparkSession, sessions: DataFrame, leads: DataFrame, name: str, root: str) -> list:
    """Bring table ``name`` to the daily funnel of all rows; return the days rewritten."""
    fresh = fun.daily_funnel(attr.last_paid_click(sessions, leads))
    ordered = fresh.select(*FUNNEL_VALUE_COLUMNS, "visit_date")
    if not table_exists(spark, name):
        ordered.write.partitionBy("visit_date").option("path", new_version_path(root, name)).saveAsTable(name)
        return [r["visit_date"] for r in ordered.select("visit_date").distinct().collect()]
    stored = spark.read.table(name).select(*FUNNEL_VALUE_COLUMNS, "visit_date")
    # Fixed once, so the comparison and the write see the same rows.
    fresh = ordered.checkpoint(eager=True)
    changed = fresh.exceptAll(stored).unionByName(stored.exceptAll(fresh)).select("visit_date").distinct()
    # Days are bounded by the calendar, so this list is small.
    days = [r["visit_date"] for r in changed.collect()]
    if not days:
        return []
    rewrite = fresh.filter(F.col("visit_date").isin(days))
    present = {r["visit_date"] for r in rewrite.select("visit_date").distinct().collect()}
    if present:
        # insertInto follows the session setting, so switch it for this write only.
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            rewrite.write.mode("overwrite").insertInto(name)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    empty_view = f"_{name}_no_rows"
    fresh.limit(0).select(*FUNNEL_VALUE_COLUMNS).createOrReplaceTempView(empty_view)
    for day in sorted(set(days) - present):
        spark.sql(
            f"INSERT OVERWRITE TABLE {name} PARTITION (visit_date = DATE'{day.isoformat()}') "
            f"SELECT * FROM {empty_view}"
        )
    spark.catalog.refreshTable(name)
    return sorted(days)


#: Rows of the visitor mart with the number of the merge that wrote them.
MERGED_SCHEMA = T.StructType([*MART_SCHEMA.fields, T.StructField("merge", T.LongType())])


def _merges(spark: SparkSession, name: str) -> list[str]:
    """The folders that make up visitor mart ``name``, oldest merge first."""
    if not table_exists(spark, name):
        return []
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return properties["merges"].split(",")


def _publish_merges(spark: SparkSession, name: str, root: str, merges: list[str]) -> None:
    """Point the view ``name`` at the newest row of each visitor in ``merges``."""
    columns = ", ".join(MART_SCHEMA.names)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('merges' = '{','.join(merges)}') AS SELECT {columns} FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY merge DESC) AS newest "
        f"FROM parquet.`{root}/{name}/{{{','.join(merges)}}}`) WHERE newest = 1"
    )


def merge_visitor_batch(
    spark: SparkSession,
    name: str,
    root: str,
    batch_sessions: DataFrame,
    new_leads: DataFrame,
    all_leads: DataFrame,
    compact_every: int = 50,
) -> DataFrame:
    """Merge one batch into visitor mart ``name`` and publish the new version.

    ``all_leads`` holds every lead received so far, ``new_leads`` the ones
    that arrived with this batch. Only the visitors of the batch are written;
    after ``compact_every`` merges the whole mart is written as one.
    """
    # One row per visitor of the batch, with the winning visit if there is one: written once, as every step below needs it.
    batch = (
        attr.credited_visits(batch_sessions).withColumn("_visited", F.lit(True))
        .join(new_leads.filter(F.col("visitor_id").isNotNull()).select("visitor_id").distinct(), "visitor_id", "full")
        .checkpoint()
    )
    batch_winners, touched = batch.filter("_visited").drop("_visited"), batch.select("visitor_id")
    merges = _merges(spark, name)
    if merges:
        stored = spark.read.schema(MERGED_SCHEMA).parquet(*[f"{root}/{name}/{m}" for m in merges])
    else:
        stored = spark.createDataFrame([], MERGED_SCHEMA)
    stored_winners = first_per_group(
        visits_of(
            stored.select(
                "visitor_id",
                "visit_date",
                F.col("utm_source").alias("source"),
                F.col("utm_medium").alias("medium"),
                F.col("utm_campaign").alias("campaign"),
                "merge",
            ),
            touched,
        ),
        ["visitor_id"],
        [F.col("merge").desc()],
    ).drop("merge")
    winners = first_per_group(stored_winners.unionByName(batch_winners), ["visitor_id"], attr.visit_order(True))
    recomputed = attr.attach_lead(winners, visits_of(all_leads, touched))
    number = int(merges[-1].split("-")[1]) + 1 if merges else 0
    merges.append(_write_merge(recomputed, name, root, number))
    _publish_merges(spark, name, root, merges)
    if len(merges) > compact_every:
        _publish_merges(spark, name, root, [_write_merge(spark.read.table(name), name, root, number)])
    return spark.read.table(name)


def _write_merge(rows: DataFrame, name: str, root: str, number: int) -> str:
    """Write mart rows under the number of their merge; return the folder's name."""
    folder = f"merge-{number}-{uuid.uuid4().hex}"
    rows.select(*MART_SCHEMA.names, F.lit(number).cast("long").alias("merge")).write.parquet(f"{root}/{name}/{folder}")
    return folder

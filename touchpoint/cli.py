"""Command line for the batch and streaming jobs.

    spark-submit -m touchpoint.cli run-reports --input s3://bucket/marketing --root s3://bucket/warehouse
    python -m touchpoint.cli stream-attribution --input /landing/visits --root /warehouse

``--input`` is a folder with ``sessions``, ``leads``, ``ya_ads`` and ``vk_ads``
Parquet data; ``--root`` is where tables are written (default: the session's
warehouse). Streaming jobs keep their checkpoints under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchpoint.plans import incremental, jobs
from touchpoint.sources.readers import read_leads, read_sessions
from touchpoint.sources.tables import output_root
from touchpoint.streaming import jobs as live

# Settings that suit these jobs at scale; applied only when the cluster or the
# submit command has not set them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def session(app_name: str) -> SparkSession:
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    configured = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_CONF.items():
        if not configured.contains(key):
            spark.conf.set(key, value)
    return spark


COMMANDS = {
    "run-reports": lambda spark, a: jobs.run_reports(spark, a.input, a.root).show(truncate=False),
    "visitor-mart": lambda spark, a: jobs.write_visitor_mart(spark, a.input, a.root),
    "campaign-mart": lambda spark, a: jobs.write_campaign_mart(spark, a.input, a.root),
    "export-csv": lambda spark, a: jobs.export_mart_csv(spark, a.input, a.root),
    "ingest-leads": lambda spark, a: jobs.ingest_leads(spark, a.input, a.root),
    "ingest-spend": lambda spark, a: jobs.ingest_spend(spark, a.input, a.root),
    "quarantine-leads": lambda spark, a: jobs.quarantine_leads(spark, a.input, a.root),
    "refresh-funnel": lambda spark, a: incremental.refresh_daily_funnel(
        spark, read_sessions(spark, a.input), read_leads(spark, a.input), "daily_funnel_by_day", a.root
    ),
    "stream-attribution": lambda spark, a: live.incremental_attribution(spark, a.input, a.root),
    "stream-funnel": lambda spark, a: live.streaming_funnel(spark, a.input, a.root),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchpoint", description="Marketing attribution jobs on Spark")
    parser.add_argument("command", choices=sorted(COMMANDS))
    parser.add_argument("--input", required=True, help="folder holding the four input tables")
    parser.add_argument("--root", default=None, help="folder for written tables (default: the warehouse)")
    args = parser.parse_args(argv)
    spark = session(f"touchpoint {args.command}")
    if args.root is None:
        args.root = output_root(spark)
    COMMANDS[args.command](spark, args)


if __name__ == "__main__":
    main()

"""Streaming jobs: keep the attribution and traffic tables current as files arrive.

Every job reads files with a declared schema (``readStream`` over the input
folder, one table's files at a time), keeps its progress in a checkpoint
under the cluster's shared checkpoint folder, and applies each micro-batch in
``foreachBatch`` idempotently: a batch replayed after a stop rewrites the
same version or is skipped, so no row is lost or doubled.

No watermark is used: visits may arrive days late and must still count, so
state that must stay exact is kept in tables rather than dropped.

* Attribution state: the winning paid (or any) visit per visitor, kept by a
  streaming aggregation in the state store (RocksDB unless the cluster picks
  another). Each batch emits only the visitors it changed and records them
  in a change log partitioned by batch id; the log is compacted into a base
  table every few batches and at the end of a run, and the visitor mart, the
  daily funnel or the lag figure is published from it with the leads as they
  stand. Work per batch follows the visitors touched, not all visitors.
* Append logs: per-batch partial aggregates written to a folder named by the
  batch id; the report aggregates the partials when it is read.
"""

from __future__ import annotations

from collections.abc import Callable

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from touchpoint.functions.columns import is_paid, wall_clock_micros
from touchpoint.operators import attribution as attr
from touchpoint.operators import funnel as fun
from touchpoint.operators import lag
from touchpoint.operators.ranking import first_per_group
from touchpoint.operators.traffic import browsing_sessions_batch
from touchpoint.sources.readers import TABLE_SCHEMAS, read_leads
from touchpoint.sources.schemas import MART_SCHEMA
from touchpoint.sources.tables import (
    checkpoint_root,
    point_table_at,
    publish_table,
    table_exists,
    table_location,
)

VISIT_STATE_COLUMNS = ["visitor_id", "visit_date", "source", "medium", "campaign"]
WINNER_SCHEMA = StructType(
    [
        StructField("visitor_id", StringType()),
        StructField("visit_date", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("medium", StringType()),
        StructField("campaign", StringType()),
    ]
)


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one input table in ``folder``: Parquet files, or directories of them, named after it."""
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def log_root(spark: SparkSession, root: str, checkpoint: str) -> str:
    """The folder for what a stream records by batch id.

    It is named after a random id kept with the stream's progress. If the
    progress is lost, batch ids count from zero again and all input is read
    again; the id is then lost too, so old records never meet the new ones.
    """
    path = f"{checkpoint}/log-id"
    try:
        kept = spark.read.text(path).first()
    except AnalysisException:
        kept = None
    log_id = kept[0] if kept else uuid.uuid4().hex
    if not kept:
        spark.createDataFrame([(log_id,)], "value string").write.mode("overwrite").text(path)
    return f"{root}/log-{log_id}"


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, resuming from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _versioned(root: str, name: str, batch_id: int) -> str:
    return f"{root}/{name}/batch-{batch_id:012d}"


# State kept per visitor can reach billions of keys: unless the cluster has
# chosen a state store, keep it in RocksDB on local disk (not the JVM heap)
# and checkpoint only the keys each batch changed.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_scalable_state_store(spark: SparkSession) -> None:
    """Pick the RocksDB state store where the session names none."""
    for key, value in STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def visit_rank() -> Column:
    """A struct whose minimum is the winning visit of ``attr.visit_order(True)``.

    Latest time first (as negated wall-clock microseconds), then source,
    medium and campaign ascending with nulls last; the visit time rides
    along as the last field.
    """
    micros = wall_clock_micros("visit_date")
    return F.struct(
        F.col("visit_date").isNull().alias("time_null"),
        (-micros).alias("neg_time"),
        F.col("source").isNull().alias("source_null"),
        F.col("source").alias("source"),
        F.col("medium").isNull().alias("medium_null"),
        F.col("medium").alias("medium"),
        F.col("campaign").isNull().alias("campaign_null"),
        F.col("campaign").alias("campaign"),
        F.col("visit_date").alias("visit_date"),
    )


def best_visit_updates(visits: DataFrame, paid_only: bool) -> DataFrame:
    """Streaming top-1 visit per visitor, kept in the state store.

    Run in update mode, each micro-batch emits only the visitors whose visits
    arrived in it, each with its best visit over everything received so far
    (a late visit that loses changes nothing; one that wins replaces it).
    The aggregation combines partially before its shuffle, so a hot cookie
    sends one row per map partition.
    """
    rows = visits.select(*VISIT_STATE_COLUMNS)
    if paid_only:
        rows = rows.filter(is_paid("medium"))
    best = rows.groupBy("visitor_id").agg(F.min(visit_rank()).alias("best"))
    return best.select(
        "visitor_id",
        F.col("best.visit_date").alias("visit_date"),
        F.col("best.source").alias("source"),
        F.col("best.medium").alias("medium"),
        F.col("best.campaign").alias("campaign"),
    )


class WinnerLog:
    """Each visitor's winning visit as a base table plus per-batch changes.

    Every micro-batch writes only its changed winners, to the partition
    ``batch_id=<id>`` of a change folder (overwritten on replay, so a batch
    applied twice leaves one copy). ``compact`` folds the changes after the
    base into a new base version, whose folder name records the last batch it
    holds; the work per batch is bounded by the visitors it touched, and the
    full rewrite happens once per ``compact_every`` batches and at the end of
    a run.
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.checkpoint = f"{checkpoint_root(spark)}/{name}_best_visits"
        self.root = log_root(spark, root, self.checkpoint)
        self.table = f"{name}_winners_{self.root.rsplit('-', 1)[-1]}"
        self.changes = f"{self.root}/{name}_winner_changes"

    def record(self, updates: DataFrame, batch_id: int) -> None:
        updates.select(*VISIT_STATE_COLUMNS).write.mode("overwrite").parquet(f"{self.changes}/batch_id={batch_id}")

    def _base(self) -> tuple[DataFrame, int]:
        location = table_location(self.spark, self.table)
        if location is None:
            return self.spark.createDataFrame([], WINNER_SCHEMA), -1
        upto = int(location.rstrip("/").rsplit("/", 1)[-1].split("-")[1])
        return self.spark.read.table(self.table).select(*VISIT_STATE_COLUMNS), upto

    def _changes_after(self, upto: int) -> DataFrame | None:
        try:
            changes = (
                self.spark.read.schema(StructType([*WINNER_SCHEMA.fields, StructField("batch_id", LongType())]))
                .option("basePath", self.changes)
                .parquet(self.changes)
            )
        except AnalysisException:
            return None
        return changes.filter(F.col("batch_id") > upto)

    def compact(self) -> DataFrame:
        """Fold outstanding changes into the base and return all winners."""
        base, upto = self._base()
        changes = self._changes_after(upto)
        if changes is None:
            return base
        # One figure from the (small) change folder, not from the winners.
        latest = changes.agg(F.max("batch_id")).first()[0]
        if latest is None:
            return base
        merged = first_per_group(
            base.unionByName(changes.select(*VISIT_STATE_COLUMNS)), ["visitor_id"], attr.visit_order(True)
        )
        path = f"{self.root}/{self.table}/upto-{latest:012d}-{uuid.uuid4().hex}"
        merged.write.parquet(path)
        point_table_at(self.spark, self.table, path)
        return self.spark.read.table(self.table)


def _run_winner_stream(spark: SparkSession, folder: str, root: str, name: str, paid_only: bool,
                       max_files_per_trigger: int | None, compact_every: int,
                       publish: Callable[[DataFrame], None] | None) -> DataFrame:
    """Stream the visits into a winner log, publishing from it as it compacts."""
    use_scalable_state_store(spark)
    log = WinnerLog(spark, root, name)

    def handle(updates: DataFrame, batch_id: int) -> None:
        log.record(updates, batch_id)
        if publish is not None and (batch_id + 1) % compact_every == 0:
            publish(log.compact())

    visits = stream_table(spark, folder, "sessions", max_files_per_trigger=max_files_per_trigger)
    run_to_end(best_visit_updates(visits, paid_only), handle, log.checkpoint, output_mode="update")
    winners = log.compact()
    if publish is not None:
        publish(winners)
    return winners


def incremental_attribution(spark: SparkSession, folder: str, root: str, target: str = "visitor_mart_live",
                            paid_only: bool = True, max_files_per_trigger: int | None = None,
                            compact_every: int = 10) -> DataFrame:
    """Keep the last-click visitor table current from the visit stream.

    Each visitor's winning visit lives in the streaming state store; each
    batch records the visitors it changed. Every ``compact_every`` batches,
    and when the available input is done, the winners are compacted and the
    target table is replaced atomically by the attribution over the visits
    processed so far, with the leads as they stand then.
    """

    def publish(winners: DataFrame) -> None:
        publish_table(attr.attach_lead(winners, read_leads(spark, folder)), target, root)

    _run_winner_stream(spark, folder, root, target, paid_only, max_files_per_trigger, compact_every, publish)
    if not table_exists(spark, target):
        return spark.createDataFrame([], MART_SCHEMA)
    return spark.read.table(target)


def streaming_funnel(spark: SparkSession, folder: str, root: str, target: str = "daily_funnel_live",
                     max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """Keep the daily campaign funnel current from the visit stream.

    A visitor whose winning visit moves to a later day leaves the old day's
    counts, because the funnel is rebuilt from the compacted winners.
    """

    def publish(winners: DataFrame) -> None:
        publish_table(fun.daily_funnel(attr.attach_lead(winners, read_leads(spark, folder))), target, root)

    _run_winner_stream(spark, folder, root, target, True, max_files_per_trigger, compact_every, publish)
    return spark.read.table(target)


def streaming_lag_p90(spark: SparkSession, folder: str, root: str, target: str = "won_lead_lag_p90_live",
                      max_files_per_trigger: int | None = None, compact_every: int = 10) -> DataFrame:
    """Keep the 90% won-lead lag current while visits and leads arrive.

    Visits update the any-visit winner log; leads are appended to a lead log
    by batch id; after both streams the figure is recomputed from the two.
    """
    lead_log = f"{target}_leads"
    progress = f"{checkpoint_root(spark)}/{lead_log}"
    logs = log_root(spark, root, progress)

    def handle_leads(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_versioned(logs, lead_log, batch_id))

    winners = _run_winner_stream(spark, folder, root, target, False, max_files_per_trigger, compact_every, None)
    run_to_end(stream_table(spark, folder, "leads", max_files_per_trigger=max_files_per_trigger), handle_leads, progress)
    leads = spark.read.schema(TABLE_SCHEMAS["leads"]).parquet(f"{logs}/{lead_log}/batch-*")
    figure = lag.lag_cutoff(lag.lead_lag(attr.attach_lead(winners, leads)))
    publish_table(figure, target, root)
    return spark.read.table(target)


def streaming_hourly_visits(spark: SparkSession, folder: str, root: str, name: str = "hourly_visits_log",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits and distinct visitors per hour, source and medium from the stream.

    Each batch appends (hour, source, medium, visitor) partial counts; the
    report sums them, so late rows count in their own hour.
    """
    progress = f"{checkpoint_root(spark)}/{name}"
    root = log_root(spark, root, progress)

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(
            F.window("visit_date", "1 hour").start.alias("window_start"), "source", "medium", "visitor_id"
        ).agg(F.count(F.lit(1)).alias("visits"))
        partial.write.mode("overwrite").parquet(_versioned(root, name, batch_id))

    run_to_end(stream_table(spark, folder, "sessions", max_files_per_trigger=max_files_per_trigger), handle, progress)
    partials = spark.read.parquet(f"{root}/{name}/batch-*")
    per_visitor = partials.groupBy("window_start", "source", "medium", "visitor_id").agg(F.sum("visits").alias("visits"))
    return per_visitor.groupBy("window_start", "source", "medium").agg(
        F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors")
    )


def streaming_sessionization(spark: SparkSession, folder: str, root: str, name: str = "visit_log",
                             gap_minutes: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Browsing sessions (30 minutes of inactivity) over every visit received.

    Each batch appends its distinct visit rows to a visit log; sessions are
    built from the log, so a late visit can still join or split a session.
    """
    progress = f"{checkpoint_root(spark)}/{name}"
    root = log_root(spark, root, progress)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.distinct().write.mode("overwrite").parquet(_versioned(root, name, batch_id))

    run_to_end(stream_table(spark, folder, "sessions", max_files_per_trigger=max_files_per_trigger), handle, progress)
    log = spark.read.schema(TABLE_SCHEMAS["sessions"]).parquet(f"{root}/{name}/batch-*")
    return browsing_sessions_batch(log, gap_minutes)


def streaming_spend_totals(spark: SparkSession, folder: str, root: str, name: str = "spend_log",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Spend totals, spend days and first and last day per UTM key from both feed streams."""
    logs = []
    for feed in ("ya_ads", "vk_ads"):
        log = f"{name}_{feed}"
        progress = f"{checkpoint_root(spark)}/{log}"
        logs.append(f"{log_root(spark, root, progress)}/{log}")

        def handle(batch: DataFrame, batch_id: int, log: str = logs[-1]) -> None:
            partial = batch.groupBy(F.to_date("campaign_date").alias("day"), *fun.UTM_KEY).agg(
                F.sum("daily_spent").alias("spent")
            )
            partial.write.mode("overwrite").parquet(f"{log}/batch-{batch_id:012d}")

        run_to_end(stream_table(spark, folder, feed, max_files_per_trigger=max_files_per_trigger), handle, progress)
    partials = spark.read.parquet(*[f"{log}/batch-*" for log in logs])
    return partials.groupBy(*fun.UTM_KEY).agg(
        F.sum("spent").alias("total_spent"),
        F.count_distinct("day").alias("spend_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


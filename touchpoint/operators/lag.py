"""Visit-to-lead lag of won leads, equal-count buckets and the 90% figure.

An unpartitioned ``ntile`` would send every won lead to one task. Instead the
global position of each row is computed in parallel:

1. range-partition the lags (Spark samples the sort key, so even a lag value
   shared by many rows is split across partitions by its tie-breaker),
   sort within partitions, and number rows inside each partition;
2. count rows per partition: a table with one row per partition, whose size
   is bounded by the partition count, not by the data;
3. turn the counts into starting offsets and join them back by broadcast.

The ranked rows are checkpointed (to the cluster's checkpoint folder) first,
so partition ids and in-partition numbers are fixed across both uses and
survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchpoint.functions.columns import WON_STATUS, lag_micros

LAG_COLUMNS = ["visitor_id", "visit_date", "created_at", "lead_id", "amount", "days_till_lead"]


def lead_lag(attributed: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Won attributed leads with the elapsed time from credited visit to lead.

    ``days_till_lead`` is an exact day-to-second interval (negative when the
    lead came earlier on the visit's day), not a count of midnights crossed.
    """
    return attributed.filter(F.col("status_id") == won_status).select(
        "visitor_id",
        "visit_date",
        "created_at",
        "lead_id",
        "amount",
        (F.col("created_at") - F.col("visit_date")).alias("days_till_lead"),
    )


def global_positions(
    df: DataFrame, order: list[str], partitions: int | None = None, by: list[str] | None = None
) -> DataFrame:
    """Add ``_pos`` (1..n in ``order``) and ``_n`` (row count) to every row.

    With ``by``, positions and counts are per group of ``by`` instead, still
    without putting a group in one task: a group spanning several range
    partitions is numbered from its per-partition counts. ``order`` should make
    rows unique (add a tie-breaker) so positions are deterministic.
    """
    by = list(by or [])
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = by + list(order)
    ordered = (
        df.repartitionByRange(partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_base"))
    # One row per (partition, group): bounded by partitions x groups that
    # straddle them, so it is small enough to broadcast.
    group = Window.partitionBy(*by) if by else Window.partitionBy()
    everything = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        *by,
        "_base",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"),
        F.sum("_cnt").over(everything).alias("_n"),
    )
    join_on = [ordered["_part"] == offsets["_part"]] + [ordered[c].eqNullSafe(offsets[c]) for c in by]
    joined = ordered.join(F.broadcast(offsets), join_on).select(
        ordered["*"], offsets["_base"], offsets["_start"], offsets["_n"]
    )
    return joined.withColumn("_pos", F.col("_start") + (F.col("_local") - F.col("_base")) + 1).drop(
        "_part", "_local", "_base", "_start"
    )


def ntile_of(position: Column, n: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of 1-based ``position`` among ``n`` rows."""
    q = F.floor(n / buckets)
    r = n % buckets
    m = r * (q + 1)
    return (
        F.when(position <= m, F.floor((position - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((position - m - 1) / q) + 1)
        .cast("int")
    )


def lag_buckets(lags: DataFrame, buckets: int = 10) -> DataFrame:
    """Equal-count buckets (``ntl``) by lag, ties broken by visitor_id."""
    keyed = lags.withColumn("_lag_us", lag_micros("visit_date", "created_at"))
    ranked = global_positions(keyed, ["_lag_us", "visitor_id"])
    return ranked.select(*lags.columns, ntile_of(F.col("_pos"), F.col("_n"), buckets).alias("ntl"))


def lag_cutoff(lags: DataFrame, bucket: int = 9, buckets: int = 10) -> DataFrame:
    """The largest lag in ``bucket``: one row, null when that bucket is empty.

    With n rows, q = n div buckets and r = n mod buckets, bucket k ends at
    sorted position k*q + min(k, r).
    """
    keyed = lags.withColumn("_lag_us", lag_micros("visit_date", "created_at"))
    ranked = global_positions(keyed.select("_lag_us", "visitor_id", "days_till_lead"), ["_lag_us", "visitor_id"])
    n = F.col("_n")
    end = F.floor(n / buckets) * bucket + F.least(F.lit(bucket), n % buckets)
    hit = (F.col("_pos") == end) & (n >= bucket)
    return ranked.agg(F.max(F.when(hit, F.col("days_till_lead"))).alias("days_90_percent_leads_closed"))


def lag_percentiles_by(lags: DataFrame, by: str, fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles of ``lag_seconds`` per group.

    Each fraction is given as (numerator, denominator); the value is the one
    at sorted position ceil(numerator * n / denominator), computed in integer
    arithmetic: the smallest value whose cumulative share reaches it.
    """
    ranked = global_positions(lags, ["lag_seconds", "visitor_id"], by=[by])
    aggs = [F.max("_n").alias("won_leads")]
    for name, (num, den) in fractions.items():
        target = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.max(F.when(F.col("_pos") == target, F.col("lag_seconds"))).alias(name))
    return ranked.groupBy(by).agg(*aggs)


def approx_lag_quantiles(lags: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.75, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate lag quantiles (Greenwald-Khanna sketches, merged per partition).

    The rank error is at most n / ``accuracy``. One row per quantile, with a
    null value when there are no lags.
    """
    seconds = (lag_micros("visit_date", "created_at") / F.lit(1_000_000.0)).cast("double")
    est = lags.agg(F.percentile_approx(seconds, list(quantiles), accuracy).alias("_v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    nulls = F.array(*[F.lit(None).cast("double") for _ in quantiles])
    zipped = F.arrays_zip(qs.alias("q"), F.coalesce(F.col("_v"), nulls).alias("lag_seconds"))
    return est.select(F.explode(zipped).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.lag_seconds").cast("double").alias("lag_seconds")
    )

"""Session helpers shared by the operators: lasting intermediates and batch sizes."""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.functions.membership import possibly_among, unused_prefix

__all__ = [
    "broadcast_model",
    "broadcast_source",
    "checkpoint_folder",
    "limit_batches",
    "model_of",
    "once_per_worker",
    "possibly_among",
    "sample_per_group",
    "stored",
    "unused_prefix",
]

ROWS_PER_BATCH = 1000
#: Parts in which each group is ranked before its best rows meet.
RANKED_PARTS = 256


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; a scratch folder only for local sessions."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; intermediate tables need a folder all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage.

    A lost executor costs no recomputation of what came before, and the
    files keep their sizes, so later joins are planned on measured sizes.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/intermediate/{name}-{uuid.uuid4().hex}"
    # Packs texts tighter than the usual codec.
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = ROWS_PER_BATCH) -> None:
    """Keep Arrow batches small enough that very long texts fit a worker's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, str(rows))


def sample_per_group(rows: DataFrame, group: str, pick: str, most: int) -> DataFrame:
    """At most ``most`` rows of each group, those with the smallest ``pick``.

    Of all rows only group and pick are shuffled; whole rows follow once they
    are few. ``group`` must have few values, as there are of languages or labels.
    A group may hold nearly all rows, so it is first ranked in parts.
    """
    place = F.row_number().over(Window.partitionBy(group).orderBy(pick))
    place_in_part = F.row_number().over(Window.partitionBy(group, "_part").orderBy(pick))
    parts = rows.select(group, pick, F.pmod(F.xxhash64(pick), F.lit(RANKED_PARTS)).alias("_part"))
    fewer = parts.withColumn("_place", place_in_part).where(F.col("_place") <= most)
    cuts = fewer.withColumn("_place", place).where(F.col("_place") <= most).groupBy(group).agg(F.max(pick).alias("_cut"))
    near = rows.join(F.broadcast(cuts), group).where(F.col(pick) <= F.col("_cut")).drop("_cut")
    return near.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def broadcast_source(spark: SparkSession, source: str | bytes) -> Broadcast:
    """What tasks build a helper from; see ``once_per_worker``."""
    return spark.sparkContext.broadcast({"source": source})


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """A learned model, packed like the functions that use it, so that workers need not have this library installed."""
    return broadcast_source(spark, cloudpickle.dumps(model))


def model_of(shared: Broadcast) -> Any:
    return once_per_worker(shared, pickle.loads)


def once_per_worker(shared: Broadcast, make: Callable[[Any], Any]) -> Any:
    """The helper built from the source, kept with the broadcast value for all tasks of a Python worker."""
    held = shared.value
    if "made" not in held:
        held["made"] = make(held["source"])
    return held["made"]

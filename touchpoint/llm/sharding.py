"""Sharding by histogram sort: shards of nearly equal bytes with one exchange.

Rows are ordered by a hash of their text, so equal texts stand together.
The borders between shards are found without sorting: every pass counts the
exact bytes per range of hashes, and the next pass divides only the ranges
that hold a border, until each border is within the tolerance of its target.
A group of equal texts stays whole unless it is large for a shard; then the
border is refined by a hash of the id inside the group.
Only then do rows move, once, to their shard and slot.

Defined cases: a null text has size 1; repeated rows share their place in the
order and get slots of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.llm.common import stored

#: Allowed distance of a border from its target, as a share of a shard.
TOLERANCE = 0.002
#: A group of equal texts is divided only if it fills more than this share of a shard.
LARGE_GROUP = 0.05
#: Bits by which one pass refines a range: 1,024 probes each.
STEP = 10
KEY_BITS = 63
#: Rows that one task numbers.
ROWS_PER_RANGE = 100_000


@dataclass(frozen=True)
class Border:
    """Rows at or above (``text_key``, ``id_key``) belong to the next shard."""

    text_key: int
    id_key: int


def _bytes_per_range(rows: DataFrame, key: str, ranges: dict[int, None], width: int) -> dict[int, list[tuple[int, int]]]:
    """Exact bytes in each of the sub-ranges of the open ranges, in key order."""
    step = max(0, width - STEP)
    within = F.shiftright(key, width)
    found = rows.where(within.isin(list(ranges))).groupBy(within.alias("range"), F.shiftright(key, step).alias("part")).agg(F.sum("size").alias("size")).collect()
    out: dict[int, list[tuple[int, int]]] = {r: [] for r in ranges}
    for row in sorted(found):
        out[row["range"]].append((row["part"], row["size"]))
    return out


def _refine(rows: DataFrame, key: str, targets: list[tuple[int, int]], slack: float) -> list[tuple[int, int, bool]]:
    """For every (bytes below the whole, target): border key, bytes below it, and whether it is near enough."""
    width = KEY_BITS
    state = [(0, below) for below, _ in targets]
    done: list[tuple[int, int] | None] = [None] * len(targets)
    while width > 0 and not all(done):
        step = max(0, width - STEP)
        parts = _bytes_per_range(rows, key, dict.fromkeys(state[i][0] for i in range(len(targets)) if not done[i]), width)
        for i, (_, target) in enumerate(targets):
            if done[i]:
                continue
            at, below = state[i]
            for part, size in parts[at]:
                if below + size > target:
                    break
                below += size
            else:
                part, size = parts[at][-1][0] + 1, 0
            state[i] = (part, below)
            near = min(((target - below), part, below), ((below + size - target), part + 1, below + size))
            if near[0] <= slack:
                done[i] = (near[1] << step, near[2])
        width = step
    return [(*done[i], True) if done[i] else (*state[i], False) for i in range(len(targets))]


def borders(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[Border]:
    """The ``shards - 1`` borders over rows with ``text_key``, ``id_key`` and ``size``."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    if not total:
        return []
    slack = tolerance * total / shards
    found = []
    for target, (key, below, near) in zip((total * i // shards for i in range(1, shards)), _refine(rows, "text_key", [(0, total * i // shards) for i in range(1, shards)], slack), strict=True):
        if near:
            found.append(Border(key, 0))
        else:
            group = rows.where(F.col("text_key") == key)
            size = group.agg(F.sum("size")).first()[0]
            if size <= LARGE_GROUP * total / shards:
                found.append(Border(key + (target - below > size / 2), 0))
                continue
            inner, _, _ = _refine(group, "id_key", [(below, target)], slack)[0]
            found.append(Border(key, inner))
    return found


def shard_rows(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` (with ``text_key``, ``id_key``, ``size``) with ``shard`` and a gapless ``slot`` in it."""
    cuts = borders(rows, shards, tolerance)
    beyond: Column = F.lit(0)
    for cut in cuts:
        past = (F.col("text_key") > cut.text_key) | ((F.col("text_key") == cut.text_key) & (F.col("id_key") >= cut.id_key))
        beyond = beyond + past.cast("int")
    ranges = 1 + rows.count() // ROWS_PER_RANGE
    placed = rows.withColumns({"shard": beyond, "part": F.col("id_key") % ranges})
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = Window.partitionBy("shard", "part").orderBy("text_key", "id_key")
    numbered = placed.withColumn("place", F.row_number().over(inside) - 1)
    return numbered.join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place")).drop("part", "start", "place")


def keyed(docs: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``docs`` with the two sort keys and the size in bytes (plus one for the row's end)."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {
            "size": (F.octet_length(value) + 1).cast("long"),
            "text_key": F.shiftrightunsigned(F.xxhash64(value), 1),
            "id_key": F.shiftrightunsigned(F.xxhash64(F.col(row_id)), 1),
        }
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Every document's shard and slot, shards being nearly equal in bytes."""
    docs = keyed(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    rows = stored(docs.select("doc_id", "size", "text_key", "id_key", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")), "shard-keys")
    placed = shard_rows(rows, shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )

"""Near-duplicate embeddings by collision counting over one-dimensional projections.

Unit vectors are projected onto many random directions. Two vectors with the
required cosine differ little in each, so they lie in a window centred on
each other (a collision) in nearly all of them, others in about a third.
Pairs with enough collisions are verified by their cosine in double
precision; window and count are set so that a pair exactly at the threshold
is missed less than once in ten thousand times.

The table is sorted by the first projection into blocks of bounded size, and
only blocks whose windows reach each other meet. A pair of blocks gives one
row per vector (its number of links and one link towards its group), never
one per pair. Equal vectors are compared once. The number of comparisons
still grows with the square of the number of distinct vectors, about two
thirds of all pairs of blocks.

Defined cases: vectors that are null, zero, or with null or non-finite
components link with nothing; vectors of different lengths do not compare;
equal vectors link with each other; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm.common import limit_batches, stored
from touchpoint.llm.components import components
from touchpoint.llm.vectors import lengths, usable

COSINE = 0.95
PROJECTIONS = 24
#: Collisions out of 24 that a pair needs. At the threshold a pair has 23.3 on average, and under 18 once in a million times.
LEAST_COLLISIONS = 18
#: Half a window, in standard deviations of the difference of a pair at the threshold.
WINDOW = 2.2
#: The same for the projection that sorts the table, where a miss is final.
SORT_WINDOW = 4.2
BLOCK_ROWS = 8192
TILE_ROWS = 256
#: Steps of a half window: projections are compared as single bytes.
_STEPS = 14


def _directions(length: int) -> np.ndarray:
    return np.random.default_rng(11).standard_normal((length, PROJECTIONS))


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(1, keepdims=True)  # very large or small components
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _block_rows(a: dict, b: dict, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors of two blocks: weight linked to each, and each one's root (by position)."""
    same = a["block"] == b["block"]
    x, y = a["unit"], b["unit"]
    reach = np.sqrt(2 - 2 * cosine)
    codes = [np.floor(m @ _directions(m.shape[1]) * (_STEPS / (WINDOW * reach))).astype(np.int64).astype(np.uint8).T.copy() for m in (x, y)]
    shift = 0 if same else len(x)
    root = np.arange(len(x) if same else len(x) + len(y))
    weight = np.zeros(len(root), np.int64)
    for start in range(0, len(x), TILE_ROWS):
        end = min(len(x), start + TILE_ROWS)
        count = np.zeros((end - start, len(y)), np.uint8)
        for left, right in zip(*codes):
            count += (left[start:end, None] + np.uint8(_STEPS) - right) <= 2 * _STEPS
        i, j = np.nonzero(count >= LEAST_COLLISIONS)
        if len(i) > 20_000:
            near = (x[start:end] @ y.T)[i, j]
        else:
            near = np.einsum("ij,ij->i", x[start + i], y[j])
        linked = (near >= cosine) & ((j > i + start) if same else True)
        i, j = i[linked] + start, j[linked]
        np.add.at(weight, i, b["copies"][j])
        np.add.at(weight, j + shift, a["copies"][i])
        rows, first = np.unique(i, return_index=True)
        for row, partners in zip(rows, np.split(j + shift, first[1:])):
            joined = np.unique(np.append(root[partners], root[row]))
            if len(joined) > 1:
                root[np.isin(root, joined[1:])] = joined[0]
    return weight, root


def linked_vectors(vectors: DataFrame, row_id: str = "vec_id", column: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``row_id``, ``n_links``, ``component_id`` and ``kept`` for every row."""
    own = F.col(row_id).cast("long")
    alone = vectors.where(F.coalesce(F.size(column), F.lit(0)) <= 0)
    found = alone.select(own.alias(row_id), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"), F.lit(True).alias("kept"))
    for length in lengths(vectors, column):
        found = found.union(_linked(vectors.where(F.size(column) == length), length, row_id, column, cosine))
    return found


def _linked(vectors: DataFrame, length: int, row_id: str, column: str, cosine: float) -> DataFrame:
    spark = vectors.sparkSession
    limit_batches(spark, 10_000)
    reach = np.sqrt(2 - 2 * cosine)
    value = F.col(column).cast("array<double>")
    rows = vectors.select(F.col(row_id).cast("long").alias("id"), value.alias("vector"), F.xxhash64(value).alias("hash_a"), F.xxhash64(value, F.lit(1)).alias("hash_b"))

    def project(batches):
        for batch in batches:
            mask, matrix = usable(batch.column(3), length)
            place = _unit(matrix) @ _directions(length)[:, 0]
            kept = batch.filter(pa.array(mask))
            yield pa.RecordBatch.from_arrays([*kept.columns[:3], pa.array(place), kept.column(3)], names=["id", "copies", "hash", "place", "vector"])

    distinct = rows.groupBy("hash_a", "hash_b").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    entries = stored(
        distinct.select("id", "copies", F.struct("hash_a", "hash_b").alias("hash"), "vector").mapInArrow(
            project, "id long, copies long, hash struct<hash_a:long,hash_b:long>, place double, vector array<double>"
        ),
        "vectors",
    )
    blocks = 1 + entries.count() // BLOCK_ROWS
    shares = [i / blocks for i in range(1, blocks)]
    borders = np.array(entries.approxQuantile("place", shares, 0.1 / blocks) if shares else [])
    limits = F.array(*[F.lit(float(x)) for x in borders]) if len(borders) else F.array().cast("array<double>")

    def gather(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        matrix = usable(table.column("vector").combine_chunks(), length)[1]
        # The last block that a window centred on this block's largest value reaches.
        until = int(np.searchsorted(borders, max(table.column("place").to_numpy()) + SORT_WINDOW * reach, "right"))
        packed = [table.column("id").to_numpy().tobytes(), table.column("copies").to_numpy().tobytes(), _unit(matrix).tobytes()]
        columns = [pa.array([key[0].as_py()], pa.int32()), pa.array([until], pa.int32()), *[pa.array([p], pa.binary()) for p in packed]]
        return pa.table(dict(zip(("block", "until", "ids", "copies", "units"), columns)))

    block = F.size(F.filter(limits, lambda x: x <= F.col("place")))
    packed = stored(
        entries.withColumn("block", block).groupBy("block").applyInArrow(gather, "block int, until int, ids binary, copies binary, units binary"), "blocks"
    )

    def compare(batches):
        def unpack(row: dict, side: str) -> dict:
            return {
                "block": row[f"block{side}"],
                "ids": np.frombuffer(row[f"ids{side}"], np.int64),
                "copies": np.frombuffer(row[f"copies{side}"], np.int64),
                "unit": np.frombuffer(row[f"units{side}"]).reshape(-1, length),
            }

        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                a, b = unpack(row, "_a"), unpack(row, "_b")
                weight, root = _block_rows(a, b, cosine)
                ids = a["ids"] if a["block"] == b["block"] else np.concatenate([a["ids"], b["ids"]])
                some = weight > 0
                yield pa.RecordBatch.from_pydict({"id": ids[some], "links": weight[some], "towards": ids[root[some]]})

    side = lambda s: packed.select(*[F.col(c).alias(f"{c}_{s}") for c in ("block", "ids", "copies", "units")])
    meeting = packed.select(F.col("block").alias("block_a"), F.explode(F.sequence("block", "until")).alias("block_b")).repartition("block_a", "block_b")
    limit_batches(spark, 1000)
    found = stored(meeting.join(side("a"), "block_a").join(side("b"), "block_b").mapInArrow(compare, "id long, links long, towards long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("towards").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (
        entries.select("id", "copies", "hash.*")
        .join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("hash_a", "hash_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    component = F.coalesce("component", "id")
    return rows.drop("vector").join(known, ["hash_a", "hash_b"], "left").select(
        F.col("id").alias(row_id), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near duplicates and group of every vector."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Near-duplicate texts by multi-index Hamming search over b-bit MinHash signatures.

A text is the set of its five-word shingles. Its signature has ``CHUNKS``
chunks of ``PARTS`` parts of 16 bits; two texts agree in a part with a
chance equal to their similarity. By the pigeonhole principle, signatures
that differ in fewer than ``2 * CHUNKS`` parts have a chunk with at most one
differing part. So each chunk is indexed once for every part that may
differ, and all pairs under that distance meet under some key.

Groups of any size are handled without forming all their pairs. Texts with
the same shingle set are one entry. Under each key all entries are compared
with the smallest one; only where a key still holds separate groups, the
members of different groups are compared, in blocks of bounded size. Comparing
further members of one group could not change any result. A longer signature
estimates each pair's similarity; links are then confirmed on the full
shingle sets.

Defined cases: a text without words has no shingles and links with nothing;
one with fewer than five words is a single shingle; rows with equal texts
form a group; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchpoint.llm.common import limit_batches, possibly_among, stored, unused_prefix
from touchpoint.llm.components import components
from touchpoint.llm.textbytes import Words, flat, flat_bytes, mixed, slices

SHINGLE_WORDS = 5
#: Similarity from which texts are near duplicates, in percent.
SIMILAR_PERCENT = 80
CHUNKS, PARTS = 6, 5
#: Parts of 8 bits that estimate the similarity of two texts that met.
ESTIMATE_PARTS = 512
#: Standard deviations by which a similar pair's estimate may fall short: about one in 100,000 does.
ESTIMATE_SLACK = 4.5
#: Texts of one key that meet in one task.
BLOCK_TEXTS = 1024

_SEPARATORS = np.isin(np.arange(256), [32, *range(9, 14)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * PARTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ESTIMATE_FACTORS = np.random.default_rng(8).integers(1, 1 << 31, ESTIMATE_PARTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's begin."""
    words = Words(_LOWER[data], offsets, _SEPARATORS)
    hashes, counts = words.hashes(), np.diff(words.rows)
    n = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    out = np.empty(bounds[-1], np.uint64)
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled = rolled * _STEP + hashes[k : k + len(rolled)]
    long = counts >= size
    place = np.repeat(long, n)
    inside = np.arange(place.sum()) - np.repeat(np.cumsum(n[long]) - n[long], n[long])
    out[place] = rolled[np.repeat(words.rows[:-1][long], n[long]) + inside]
    for row in np.flatnonzero(~long & (counts > 0)):
        value = np.uint64(counts[row])
        for h in hashes[words.rows[row] : words.rows[row + 1]]:
            value = np.uint64((int(value) * int(_STEP) + int(h)) & (1 << 64) - 1)
        out[bounds[row]] = value
    return mixed(out), bounds


def _sketches(batches):
    names = ["id", "n_shingles", "set_a", "set_b", "signature", "estimate"]
    for batch in batches:
        data, offsets = flat(batch.column(1))
        for first, end, part, at in slices(data, offsets):
            values, bounds = shingles(part, at)
            rows = end - first
            size, fingerprints = np.zeros(rows, np.int64), np.zeros((2, rows), np.uint64)
            for row in np.flatnonzero(np.diff(bounds)):
                distinct = np.unique(values[bounds[row] : bounds[row + 1]])
                size[row] = len(distinct)
                fingerprints[:, row] = distinct.sum(dtype=np.uint64), mixed(distinct ^ _STEP).sum(dtype=np.uint64)
            signature = np.zeros((rows, CHUNKS * PARTS), np.int32)
            estimate = np.zeros((rows, ESTIMATE_PARTS), np.uint8)
            filled = np.flatnonzero(size)
            if len(filled):
                for k, factor in enumerate(_FACTORS):
                    least = np.minimum.reduceat(values * factor, bounds[filled])
                    signature[filled, k] = least & np.uint64(0xFFFF)
                short = (values >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_ESTIMATE_FACTORS):
                    estimate[filled, k] = np.minimum.reduceat(short * factor, bounds[filled]) & np.uint32(0xFF)
            ends = np.arange(0, signature.size + 1, CHUNKS * PARTS, dtype=np.int32)
            columns = [pa.array(size), *map(pa.array, fingerprints.view(np.int64)), pa.ListArray.from_arrays(ends, signature.ravel()), pa.array([e.tobytes() for e in estimate], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], *columns], names=names)


def sketches(texts: DataFrame) -> DataFrame:
    """Set size, set fingerprint and signature of each text; takes ``id`` and ``text``."""
    limit_batches(texts.sparkSession)
    return texts.select(F.col("id").cast("long").alias("id"), "text").mapInArrow(_sketches, "id long, n_shingles long, set_a long, set_b long, signature array<int>, estimate binary")


def _keys() -> list:
    """One key per chunk and part that may differ."""
    part = lambda chunk, k: F.col("signature")[chunk * PARTS + k]
    return [
        F.xxhash64(F.lit(chunk * PARTS + free), *[part(chunk, k) for k in range(PARTS) if k != free])
        for chunk in range(CHUNKS)
        for free in range(PARTS)
    ]


def _confirmed(percent: int):
    def confirm(batches):
        for batch in batches:
            n = batch.num_rows
            linked = np.zeros(n, bool)
            first, second = flat(batch.column(2)), flat(batch.column(3))
            for row in range(n):
                sets = []
                for data, at in (first, second):
                    own = data[at[row] : at[row + 1]]
                    sets.append(np.unique(shingles(own, np.array([0, len(own)]))[0]))
                shared = len(np.intersect1d(*sets, assume_unique=True))
                linked[row] = 100 * shared >= percent * (len(sets[0]) + len(sets[1]) - shared)
            yield batch.select([0, 1]).filter(pa.array(linked))

    return confirm


def _least_agreeing(percent: int) -> float:
    share = percent / 100
    return ESTIMATE_PARTS * share - ESTIMATE_SLACK * (ESTIMATE_PARTS * share * (1 - share)) ** 0.5


def _likely(percent: int):
    """Pairs whose set sizes and estimates allow the wanted similarity."""

    def estimate(batches):
        for batch in batches:
            sizes = [batch.column(c).to_numpy() for c in (2, 3)]
            parts = [flat_bytes(batch.column(c)).reshape(-1, ESTIMATE_PARTS) for c in (4, 5)]
            near = ((parts[0] == parts[1]).sum(1) >= _least_agreeing(percent)) & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes))
            yield batch.select([0, 1]).filter(pa.array(near))

    return estimate


def _first_slot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The first key under which two signatures meet, so that a pair is given once."""
    differing = (x != y).reshape(-1, CHUNKS, PARTS)
    chunk = (differing.sum(2) <= 1).argmax(1)
    return chunk * PARTS + differing[np.arange(len(x)), chunk].argmax(1)


def _unpacked(batch: pa.RecordBatch, row: int, side: str) -> dict[str, np.ndarray]:
    """The members of one block as columns."""
    column = lambda name: batch.column(f"{name}_{side}")[row].values
    plain = {name: column(name).to_numpy(zero_copy_only=False) for name in ("ids", "groups", "sizes")}
    return plain | {
        "signatures": column("signatures").flatten().to_numpy().reshape(-1, CHUNKS * PARTS),
        "estimates": flat_bytes(column("estimates")).reshape(-1, ESTIMATE_PARTS),
    }


def _meeting(percent: int):
    """Pairs of two blocks that lie in different groups and may be similar."""

    def compare(batches):
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for row in range(batch.num_rows):
                slot, x, y = batch.column("slot_x")[row].as_py(), _unpacked(batch, row, "x"), _unpacked(batch, row, "y")
                for start in range(0, len(x["ids"]), 64):
                    tile = slice(start, start + 64)
                    sizes = x["sizes"][tile, None], y["sizes"]
                    i, j = np.nonzero((x["groups"][tile, None] != y["groups"]) & (100 * np.minimum(*sizes) >= percent * np.maximum(*sizes)))
                    i += start
                    here = _first_slot(x["signatures"][i], y["signatures"][j]) == slot
                    i, j = i[here], j[here]
                    for k in range(0, len(i), 8192):
                        own, other = i[k : k + 8192], j[k : k + 8192]
                        near = (x["estimates"][own] == y["estimates"][other]).sum(1) >= _least_agreeing(percent)
                        found.append(np.sort(np.stack([x["ids"][own[near]], y["ids"][other[near]]]), axis=0))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return compare


def _pairs_across(members: DataFrame, groups: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Likely pairs under keys that still hold several groups."""
    grouped = members.join(groups, members["id"] == groups["node"], "left").select("key", "slot", "id", F.coalesce("component", "id").alias("component"))
    apart = grouped.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    placed = grouped.join(apart, "key").select("key", "slot", "id", "component", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK_TEXTS)).alias("block"))
    member = F.struct("id", "component", "n_shingles", "signature", "estimate")
    packed = placed.join(entries.select("id", "n_shingles", "signature", "estimate"), "id").groupBy("key", "slot", "block").agg(F.collect_list(member).alias("m"))
    columns = {"ids": "m.id", "groups": "m.component", "sizes": "m.n_shingles", "signatures": "m.signature", "estimates": "m.estimate"}
    packed = stored(packed.select("key", "slot", "block", *[F.col(c).alias(n) for n, c in columns.items()]), "open-keys")
    side = lambda s: packed.select("key", *[F.col(c).alias(f"{c}_{s}") for c in ("slot", "block", *columns)])
    return side("x").join(side("y"), "key").where("block_x <= block_y").drop("slot_y").mapInArrow(_meeting(percent), "a long, b long").distinct()


def _links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select("a").union(pairs.select("b"))
    text = lambda name: possibly_among(texts, "id", ids, "possible").where("possible").select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    both = pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")


def near_duplicates(docs: DataFrame, row_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``row_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links) and ``kept`` for every row."""
    texts = docs.select(F.col(row_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = stored(sketches(texts), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    entries = stored(rows.where("n_shingles > 0").groupBy(*same_set).agg(F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("estimate").alias("estimate")), "entries")

    indexed = entries.select("id", F.posexplode(F.array(*_keys())).alias("slot", "key"))
    hubs = indexed.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(indexed.join(hubs, "key"), "members")
    side = lambda name: entries.select(F.col("id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("estimate").alias(f"estimate_{name}"))
    pairs = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    known = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "n_a", "n_b", "estimate_a", "estimate_b")
    links = _links(known.mapInArrow(_likely(percent), "a long, b long"), texts, percent)
    groups = components(links)

    others = members.where("id <> hub")
    limit_batches(docs.sparkSession, 100)
    more = _links(_pairs_across(others, groups, entries, percent), texts, percent)
    if not more.isEmpty():
        groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    found = entries.join(groups, entries["id"] == groups["node"], "left").select(*same_set, F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(found, same_set, "left").select(
        F.col("id").alias(row_id), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )


def distinct_documents(docs: DataFrame, row_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates; rows without words all stay.

    Only rows that may have a near duplicate are moved to be compared with the list of kept ones.
    """
    own = unused_prefix(docs)
    # Ids may repeat with other texts, so a row is known by both, and by two hashes, as one may collide among very many rows.
    key, other, possible = f"{own}key", f"{own}other", f"{own}possible"
    row = [F.col(f"`{row_id}`"), F.col(f"`{text}`")]
    keyed = docs.withColumn(key, F.xxhash64(*row)).withColumn(other, F.xxhash64(F.lit(1), *row))
    found = stored(near_duplicates(keyed.select(key, F.col(f"`{text}`").alias("text")), key, percent=percent).where("n_shingles > 0"), "found")
    grouped = found.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(found.join(grouped, "component_id").select(key, "kept"), "members-of-groups")
    flagged = possibly_among(keyed, key, members, possible)
    dropped = members.where("not kept").select(key).distinct()
    compared = flagged.where(possible).join(dropped, key, "left_anti")
    repeated = compared.join(members.select(key).distinct(), key, "left_semi").dropDuplicates([key, other])
    single = compared.join(members.select(key).distinct(), key, "left_anti")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return flagged.where(~F.col(possible)).select(*columns).union(single.select(*columns)).union(repeated.select(*columns))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, from a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)

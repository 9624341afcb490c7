"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is indexed in the leaf
whose centres it follows. A query visits leaves best bin first: a priority
queue holds the branches seen so far, ordered by the largest inner product
that their members may reach. How many leaves to visit is calibrated on the
sample by widening until the wanted recall against an exact search is met;
a query goes on while its leaves hold too few rows.

Leaves meet their queries in blocks of bounded size, so one leaf with a
large share of all vectors spreads over many tasks.

Defined cases: vectors that are null, zero, or with null or non-finite
components take no part; only vectors of the query's length are candidates;
ties go to the smaller id; with fewer candidates than asked for, all are
returned.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchpoint.llm.common import broadcast_model, limit_batches, model_of, stored
from touchpoint.llm.vectors import lengths, usable

NEIGHBOURS = 20
#: Rows the tree is fitted and calibrated on.
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 200
RECALL = 0.97
BRANCHES = 8
LEAF_ROWS = 1024
BLOCK_ROWS = 4096
RESULT = "query_id long, rank int, vec_id long, score double"


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


class Tree:
    """Nested k-means clusters of a sample, with numbered leaves."""

    def __init__(self, sample: np.ndarray, leaf_rows: int):
        self.leaves = 0
        self.random = np.random.default_rng(5)
        self.root = self._grow(sample, max(leaf_rows, 8))

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> Node:
        centre = rows.mean(0)
        node = Node(centre, float(np.sqrt(((rows - centre) ** 2).sum(1).mean())))
        if len(rows) > leaf_rows:
            centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(8):
                member = self._nearest(rows, centres)
                centres = np.stack([rows[member == k].mean(0) if (member == k).any() else centres[k] for k in range(BRANCHES)])
            member = self._nearest(rows, centres)
            parts = [rows[member == k] for k in range(BRANCHES) if (member == k).any()]
            if len(parts) > 1:
                node.children = [self._grow(part, leaf_rows) for part in parts]
                return node
        node.leaf = self.leaves
        self.leaves += 1
        return node

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return ((centres**2).sum(1) - 2 * rows @ centres.T).argmin(1)

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        leaf = np.zeros(len(rows), np.int32)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            if not node.children:
                leaf[own] = node.leaf
            elif len(own):
                member = self._nearest(rows[own], np.stack([c.centre for c in node.children]))
                waiting += [(child, own[member == k]) for k, child in enumerate(node.children)]
        return leaf

    def visits(self, query: np.ndarray, wanted: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``wanted`` leaves in best-bin-first order, and more until they hold ``rows`` by their ``sizes``."""
        size = float(np.linalg.norm(query))
        queue, order, found, held = [(0.0, 0, self.root)], 0, [], 0
        while queue and (len(found) < wanted or held < rows):
            _, _, node = heapq.heappop(queue)
            if not node.children:
                found.append(node.leaf)
                held += 0 if sizes is None else int(sizes[node.leaf])
            for child in node.children:
                order += 1
                heapq.heappush(queue, (-float(query @ child.centre) - size * child.radius, order, child))
        return found


def calibrated_visits(tree: Tree, sample: np.ndarray, neighbours: int, recall: float) -> int:
    """The fewest leaves to visit for the wanted mean recall over the sample's own nearest rows."""
    # Drawn from all of the sample: rows stored together may all be copies of one.
    queries = np.random.default_rng(6).permutation(len(sample))[:CALIBRATION_QUERIES]
    leaf = tree.assign(sample)
    needed = []
    for at in queries:
        query = sample[at]
        score = sample @ query
        score[at] = -np.inf
        place = np.empty(tree.leaves, int)
        place[tree.visits(query, tree.leaves)] = np.arange(tree.leaves)
        needed.append(place[leaf[np.argsort(-score)[: min(neighbours, len(sample) - 1)]]])
    places = np.sort(np.concatenate(needed)) if needed else np.zeros(0, int)
    return int(places[min(len(places) - 1, int(np.ceil(recall * len(places))))]) + 1 if len(places) else 1


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, neighbours: int):
    """The nearest rows of each query within a block, ties to the smaller id."""
    scores = queries @ rows.T
    for at, query in enumerate(query_ids):
        own = scores[at]
        own[ids == query] = -np.inf
        if len(own) > neighbours:
            least = np.partition(own, len(own) - neighbours)[len(own) - neighbours]
            near = np.flatnonzero(own >= least - 1e-9 * max(1.0, abs(least)))
        else:
            near = np.arange(len(own))
        near = near[own[near] > -np.inf]
        exact = (rows[near] * queries[at]).sum(1)  # equal rows get equal scores, unlike in a matrix product
        first = np.lexsort((ids[near], -exact))[:neighbours]
        yield query, ids[near][first], exact[first]


def nearest(vectors: DataFrame, is_query, row_id: str = "vec_id", column: str = "embedding", neighbours: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (inner product) of each query's nearest rows."""
    found = vectors.sparkSession.createDataFrame([], RESULT)
    for length in lengths(vectors, column):
        found = found.union(_nearest(vectors.where(F.size(column) == length), length, is_query, row_id, column, neighbours, recall))
    return found


def _nearest(vectors: DataFrame, length: int, is_query, row_id: str, column: str, neighbours: int, recall: float) -> DataFrame:
    spark = vectors.sparkSession
    limit_batches(spark, 10_000)
    rows = vectors.select(F.col(row_id).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.col(column).cast("array<double>").alias("vector"))
    total = rows.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select("vector").limit(SAMPLE_ROWS).toArrow()
    sample = usable(picked.column(0).combine_chunks(), length)[1] if picked.num_rows else np.zeros((0, length))
    if not len(sample):
        return spark.createDataFrame([], RESULT)
    tree = Tree(sample, int(LEAF_ROWS * len(sample) / total))
    visits = calibrated_visits(tree, sample, neighbours, recall)
    shared = broadcast_model(spark, tree)

    def index(batches):
        for batch in batches:
            mask, matrix = usable(batch.column(2), length)
            kept = batch.filter(pa.array(mask))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(model_of(shared).assign(matrix))], names=["id", "asks", "vector", "leaf"])

    def ask(batches):
        for batch in batches:
            leaves = [model_of(shared).visits(q, visits, sizes, neighbours + 1) for q in usable(batch.column(1), length)[1]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int32()))], names=["id", "vector", "leaves"])

    indexed = stored(rows.mapInArrow(index, "id long, asks boolean, vector array<double>, leaf int"), "indexed")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, rows_held in indexed.groupBy("leaf").count().collect():
        sizes[leaf] = rows_held
    # A query's own row lies in a leaf too, so it needs one more than it returns.
    questions = indexed.where("asks").select("id", "vector").mapInArrow(ask, "id long, vector array<double>, leaves array<int>")
    # One row per leaf, so never more than the sample has rows.
    blocks = F.broadcast(indexed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    askers = 1 + indexed.where("asks").count() // BLOCK_ROWS
    part = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    left = (
        questions.select("id", "vector", F.explode("leaves").alias("leaf"), part(F.lit(askers)).alias("askers"))
        .join(blocks, "leaf")
        .select("id", "vector", "leaf", "askers", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    )
    right = indexed.join(blocks, "leaf").select(
        "id", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.lit(askers - 1))).alias("askers"), part(F.col("blocks")).alias("block")
    )

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if asking.num_rows and held.num_rows:
            matrices = [usable(t.column("vector").combine_chunks(), length)[1] for t in (asking, held)]
            for query, ids, scores in _best(asking.column("id").to_numpy(), matrices[0], held.column("id").to_numpy(), matrices[1], neighbours):
                for column, values in zip(out, (np.full(len(ids), query), ids, scores)):
                    column.append(values)
        empty = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({n: np.concatenate([e, *c]) for n, e, c in zip(("query_id", "vec_id", "score"), empty, out)})

    keys = ["leaf", "askers", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)

"""Embedding operators against brute force on small tables that the tests build."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from touchpoint.llm import embedding_duplicates, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"
ODD = [(1001, None), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, [1.0])]


def _vectors(seed: int = 3) -> tuple[np.ndarray, list]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(40, 16))
    rows = (centres[rng.integers(0, 40, 300)] + rng.normal(scale=0.2, size=(300, 16))).astype(np.float32)
    rows[10] = rows[11]
    return rows.astype(float), [(i, [float(x) for x in r]) for i, r in enumerate(rows)]


def test_every_link_and_group_is_found(spark):
    rows, table = _vectors()
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(1))
    found = {r["vec_id"]: r for r in embedding_duplicates.linked_vectors(spark.createDataFrame(table + ODD, SCHEMA)).collect()}
    assert near.sum() > 100
    assert [found[i]["n_links"] for i in range(300)] == near.sum(1).tolist()
    assert [found[i]["component_id"] for i in range(300)] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in ODD)


def test_nearest_reach_the_wanted_recall_in_order(spark):
    rows, table = _vectors()
    found = nearest_vectors.nearest(spark.createDataFrame(table + ODD, SCHEMA), F.col("vec_id") % 20 == 0, neighbours=5).collect()
    hits = 0
    for query in range(0, 300, 20):
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [(-r["score"], r["vec_id"]) for r in own] == sorted((-r["score"], r["vec_id"]) for r in own)
        scores = rows @ rows[query]
        scores[query] = -np.inf
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(300), -scores))[:5].tolist()))
    assert hits >= 0.9 * 75


def test_recall_holds_if_copies_are_stored_first():
    rng = np.random.default_rng(4)
    rows = np.concatenate([np.tile(rng.normal(size=16), (600, 1)), rng.normal(size=(3000, 16))])
    tree = nearest_vectors.Tree(rows, 64)
    leaf, visits, hits = tree.assign(rows), nearest_vectors.calibrated_visits(tree, rows, 20, 0.97), []
    for at in range(0, len(rows), 20):
        scores = rows @ rows[at]
        scores[at] = -np.inf
        hits.append(np.isin(leaf[np.argsort(-scores)[:20]], tree.visits(rows[at], visits)).mean())
    assert np.mean(hits) >= 0.9


def test_queries_in_small_leaves_get_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "LEAF_ROWS", 8)
    found = nearest_vectors.nearest(spark.createDataFrame(_vectors()[1], SCHEMA), F.col("vec_id") % 20 == 0, recall=0.1)
    assert [r["count"] for r in found.groupBy("query_id").count().collect()] == [20] * 15


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_duplicates.linked_vectors(empty).collect() == []
    assert nearest_vectors.nearest(empty, F.lit(True)).collect() == []


def test_vectors_of_every_length_are_compared(spark):
    table = spark.createDataFrame(_vectors()[1] + [(400, [3.0, 4.0]), (420, [3.0, 4.0]), (440, [-4.0, 3.0]), (460, None), (480, [])], SCHEMA)
    found = {r["vec_id"]: tuple(r)[1:] for r in embedding_duplicates.linked_vectors(table).where("vec_id >= 400").collect()}
    assert found == {400: (1, 400, True), 420: (1, 400, False), **{i: (0, i, True) for i in (440, 460, 480)}}
    near = nearest_vectors.nearest(table, F.col("vec_id") == 420).orderBy("rank").collect()
    assert [tuple(r) for r in near] == [(420, 1, 400, 25.0), (420, 2, 440, 0.0)]

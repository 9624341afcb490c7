"""Shards of small made-up tables: bytes, slots and groups of equal texts."""

from __future__ import annotations

import random
from collections import defaultdict

from touchpoint.llm.sharding import keyed, shard_rows


def shards_of(spark, docs, shards=8):
    rows = keyed(spark.createDataFrame(docs, "doc_id long, text string"))
    return [(r["doc_id"], r["size"], r["shard"], r["slot"]) for r in shard_rows(rows, shards).select("doc_id", "size", "shard", "slot").collect()]


def test_small_groups_of_equal_texts_stay_whole(spark):
    pick = random.Random(3)
    texts = [f"text {i} " + "x" * pick.randint(50, 150) for i in range(600)]
    docs = [(i, texts[i % 600]) for i in range(4000)]
    found = shards_of(spark, docs)
    assert sorted(i for i, *_ in found) == list(range(4000))
    held, sizes, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for i, size, shard, slot in found:
        held[texts[i % 600]].add(shard)
        sizes[shard] += size
        slots[shard].append(slot)
    assert all(len(s) == 1 for s in held.values())
    assert len(sizes) == 8 and max(sizes.values()) <= 1.05 * sum(sizes.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_group_larger_than_a_shard_is_divided(spark):
    found = shards_of(spark, [(i, "same" if i % 3 else f"other {i}") for i in range(3000)] + [(5000, None), (5001, "")])
    sizes = defaultdict(int)
    for _, size, shard, _ in found:
        sizes[shard] += size
    assert len(found) == 3002 and max(sizes.values()) <= 1.02 * sum(sizes.values()) / 8


def test_no_rows(spark):
    assert shards_of(spark, []) == []

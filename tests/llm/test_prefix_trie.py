"""The prefix trie against one that is built from all prefixes at once. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from touchpoint.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(len(o) > len(leaf) and o[: len(leaf)] == leaf for o in below)]
        saved = sum((len(members[o]) - 1) * len(o[-1][1].encode()) for o in below if o)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(ids), len(node), parent, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(spark, rows, ids=None, block=50_000):
    frame = spark.createDataFrame(rows, SCHEMA)
    ids = ids and spark.createDataFrame([(i,) for i in ids], "conv_id long")
    result = [tuple(r) for r in prefix_trie(frame, ids, block).select(COLUMNS).collect()]
    assert len(set(result)) == len(result)
    return set(result)


@pytest.mark.parametrize("block", [1, 3, 50_000])
def test_all_nodes_of_random_conversations(spark, block):
    pick = random.Random(block)
    turns = [("user", "hello"), ("user", "é𝄞"), ("assistant", "yes"), ("assistant", "")]
    conversations = {i: [pick.choice(turns) for _ in range(pick.choice([0, 1, 2, 3, 3, 6]))] for i in range(60)}
    conversations |= {100 + i: conversations[0] + turns for i in range(40)}
    rows = [(i, place, *turn) for i, held in conversations.items() for place, turn in enumerate(held)]
    pick.shuffle(rows)
    assert found(spark, rows, list(conversations), block) == all_prefixes(conversations)


def test_a_long_conversation_and_odd_turns(spark):
    long = [("user", f"turn {i}") for i in range(1500)]
    rows = [(i, place, *turn) for i in (3, 12) for place, turn in enumerate(long[: 1500 - i])]
    rows += [(5, 7, "user", "b"), (5, None, None, None), (5, 2, "user", "x" * 100_000), (None, 1, "user", "lost")]
    expected = {3: long[:1497], 12: long[:1488], 5: [("", ""), ("user", "x" * 100_000), ("user", "b")]}
    result = found(spark, rows)
    assert len(result) == 1 + 1497 + 3
    shallow = {i: t[:1] if i != 5 else t for i, t in expected.items()}
    assert {r[:5] for r in result if r[0] == 5} == {r[:5] for r in all_prefixes(shallow) if r[0] == 5}
    root = next(r for r in result if r[1] == 0)
    assert root[3:6] == (3, 2, 2) and root[6] == sum(len(t) for _, t in long[:1488])


def test_no_conversations(spark):
    assert found(spark, []) == set()

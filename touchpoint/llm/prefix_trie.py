"""The trie of all conversation beginnings, to see how much text a prefix cache would save.

Every distinct sequence of first turns is a node. Conversations become
sequences of turn digests, equal ones count as one, and the rest is sorted.
The common prefix of two neighbours is then the deepest node above both, so a
union-find over neighbours, deepest common prefix first, builds the trie:
where two components meet, a branching node arises. Nodes that do not branch
lie on the edges between those and are written out from there.

The sorted sequences are handled in blocks of fixed size, spread over all
tasks. A node can only go on in another block if the block's first or last
sequence runs through it. These few nodes (two conversations' worth a block)
are contracted to their own totals and merged across all blocks; all others
are complete where they are. Texts themselves are hashed first and never move.

Defined cases: turns without a number come first, equal numbers go by the
turns' digests; a null role or text is an empty one; rows without a
conversation id are left out; without conversations there are no nodes. A
conversation must fit a row as digests, at some 40 bytes a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchpoint.llm.common import stored

#: Distinct conversations that are in memory at a time.
BLOCK_SEQUENCES = 50_000
#: Characters of a turn's digest.
DIGEST = 32
NO_ENDS = hashlib.sha256().hexdigest()

_PARTS = "node string, parent string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, last_bytes long, ends_sha256 string"
_NAMES = [part.split()[0] for part in _PARTS.split(", ")]


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every conversation as the digests of its turns in a row, with the bytes of each text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    ordered = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    found = ordered.select("conv_id", F.array_join("turns.digest", "").alias("key"), F.col("turns.bytes").alias("sizes"))
    if ids is not None:
        every = ids.where("conv_id is not null").select("conv_id").distinct().join(found, "conv_id", "left")
        found = every.select("conv_id", F.coalesce("key", F.lit("")).alias("key"), F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"))
    return found.withColumn("node", F.md5("key"))


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ids of one node, joined to one text for each stretch of rows."""
    for batch in batches:
        runs = [(node, [i for _, i in run]) for node, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0))]
        columns = [node for node, _ in runs], [ids[0] for _, ids in runs], [",".join(map(str, ids)) for _, ids in runs]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string()))], names=["node", "first", "ids"])


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for all sorted texts of a node, which are never held together."""
    rows = ((node, ids) for batch in batches for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
    for node, texts in groupby(rows, itemgetter(0)):
        state = hashlib.sha256(next(texts)[1].encode())
        for _, ids in texts:
            state.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})


def _ends(every: DataFrame) -> DataFrame:
    """A digest of the ids of each group of equal conversations.

    A digest must see its ids in order, so the rows of a large group are first joined in many tasks.
    """
    ordered = every.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    listed = ordered.mapInArrow(_listed, "node string, first long, ids string")
    return listed.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digested, "node string, ends_sha256 string")


@dataclass(slots=True)
class Node:
    """A branching node or the end of a conversation; its totals are those of complete children."""

    key: str
    sizes: list[int]
    depth: int
    conv_id: int
    n_convs: int
    ends: str | None = None
    parent: Node | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    #: Names of all prefixes, if the node may go on in another block.
    names: list[str] | None = None


def _common(a: str, b: str) -> int:
    """The number of first turns that two conversations share."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        if a.startswith(b[: DIGEST * middle]):
            low = middle
        else:
            high = middle - 1
    return low


def _grown(ends: list[Node]) -> list[Node]:
    """All branching nodes above sorted, distinct conversations, the root included."""
    nodes, tops, above = ends.copy(), ends.copy(), list(range(len(ends)))

    def component(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def hang(child: Node, parent: Node) -> None:
        child.parent = parent
        parent.conv_id, parent.n_convs = min(parent.conv_id, child.conv_id), parent.n_convs + child.n_convs

    shared = [_common(a.key, b.key) for a, b in zip(ends, ends[1:])]
    for i in sorted(range(len(shared)), key=lambda i: -shared[i]):
        left, right = component(i), component(i + 1)
        top = tops[left]
        if top.depth > shared[i]:
            top = Node(top.key, top.sizes, shared[i], top.conv_id, 0)
            hang(tops[left], top)
            nodes.append(top)
        hang(tops[right], top)
        above[right], tops[left] = left, top
    top = tops[component(0)]
    if top.depth:
        nodes.append(Node(top.key, top.sizes, 0, top.conv_id, 0))
        hang(top, nodes[-1])
    return nodes


def _prefix_names(key: str) -> list[str]:
    """A digest of every prefix, from the empty one on."""
    state = hashlib.md5()
    names = [state.hexdigest()]
    for at in range(0, len(key), DIGEST):
        state.update(key[at : at + DIGEST].encode())
        names.append(state.hexdigest())
    return names


def _block_nodes(ends: list[Node]) -> Iterator[tuple]:
    """Rows for all nodes above a block's conversations; those with a name are parts of nodes."""
    nodes = _grown(ends)
    for node in (ends[0], ends[-1]):
        names = _prefix_names(node.key)
        while node and not node.names:
            node.names, node = names, node.parent
    for node in sorted(nodes, key=lambda n: -n.depth):
        parent, ends_here = node.parent, node.ends
        children, leaves, saved = node.children, node.leaves, node.saved
        if not node.names:
            leaves = leaves or 1
        for depth in range(node.depth, parent.depth if parent else -1, -1):
            size = node.sizes[depth - 1] if depth else 0
            if node.names:
                above = node.names[depth - 1] if depth else None
                yield node.names[depth], above, node.conv_id, depth, None, node.n_convs, children, leaves, saved, size, ends_here
                children = leaves = saved = 0
            else:
                saved += (node.n_convs - 1) * size
                last = depth == parent.depth + 1
                above = parent.names[parent.depth] if last and parent.names else None
                parent_id = None if above else parent.conv_id if last else node.conv_id
                yield None, above, node.conv_id, depth, parent_id, node.n_convs, children, leaves, saved, size, ends_here or NO_ENDS
                children = 1
            ends_here = None
        if not node.names:
            parent.children, parent.leaves, parent.saved = parent.children + 1, parent.leaves + leaves, parent.saved + saved


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string() if " string" in part else pa.int64() for part in _PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=_NAMES)


def _merged(parts: pa.Table) -> pa.Table:
    """Whole nodes from their parts in all blocks, each with the totals of the nodes below it."""
    nodes = {row["node"]: row for row in parts.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["saved_tokens"] += (row["n_convs"] - 1) * row["last_bytes"]
        row["n_leaves"] = row["n_leaves"] or 1
        if above := nodes.get(row["parent"]):
            row["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += row["n_leaves"]
            above["saved_tokens"] += row["saved_tokens"]
    return pa.Table.from_batches([_rows([tuple(row[n] for n in _NAMES) for row in nodes.values()])])


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, block: int = BLOCK_SEQUENCES) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``.

    ``turns`` has the columns conv_id, turn, role and text; ``ids`` may name
    further conversations, which have no turns. A node carries its smallest
    conversation and its parent's, its depth, the conversations that begin
    with it, its children, the leaves below it, the bytes that storing its
    subtree once saves, and a digest of the conversations that end there.
    """
    every = stored(sequences(turns, ids), "sequences")
    distinct = every.groupBy("node").agg(F.any_value("key").alias("key"), F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))

    def nodes(batches):
        held: list[Node] = []
        for batch in batches:
            for key, sizes, conv_id, n_convs, ends in zip(*(c.to_pylist() for c in batch.columns)):
                held.append(Node(key, sizes, len(sizes), conv_id, n_convs, ends))
                if len(held) == block:
                    yield _rows(list(_block_nodes(held)))
                    held = []
        if held:
            yield _rows(list(_block_nodes(held)))

    ordered = distinct.join(_ends(every), "node").select("key", "sizes", "conv_id", "n_convs", "ends_sha256").repartitionByRange("key").sortWithinPartitions("key")
    found = stored(ordered.mapInArrow(nodes, _PARTS), "trie-parts")
    total = lambda c: F.sum(c).alias(c)
    parts = found.where("node is not null").groupBy("node").agg(
        F.any_value("parent").alias("parent"),
        F.min("conv_id").alias("conv_id"),
        F.any_value("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"),
        *map(total, ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.any_value("last_bytes").alias("last_bytes"),
        F.coalesce(F.max("ends_sha256"), F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    merged = stored(parts.groupBy().applyInArrow(_merged, _PARTS), "merged-nodes")
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged_id"))
    complete = found.where("node is null").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "merged_id"))
    return complete.select(merged.columns).union(merged).drop("node", "parent", "last_bytes")

"""The prefix tree of a set of conversations: which openings they share, and what sharing saves.

The tree is found by peeling.  Conversations, in the order of their turns, lie in ranges.
Each range starts at its greatest depth: conversations that end there join the nodes that
survive from below, every node is reported, and loses its last turn; nodes that are then
equal merge and go on upwards.  Only nodes on the first and last path of a range can have
members outside it.  They stay open and are peeled again with those of neighbouring ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.shared import prepare_workers, saved

DIGEST = 32  # hexadecimal digits that stand for a turn
NODES_AT_ONCE = 100_000  # closed nodes that a task holds before it reports them
RANGES_AT_ONCE = 64  # neighbouring ranges whose open nodes meet in one task
FIRST_PATH, LAST_PATH = 1, 2

NODE_LAYOUT = (
    "node string, parent string, depth long, length long, members long, smallest long, parent_smallest long,"
    " children long, leaves long, saved long, range long, edges int"
)


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per distinct opening; ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def conversations_by_id(turns: DataFrame) -> DataFrame:
    """Gather rows by turn into ``turns``, ordered by turn number, rows without one first.

    Null roles and texts become empty.  Rows with the same number are ordered by role and text.
    A conversation is one row, so it must fit into a task's memory.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = F.sort_array(F.collect_list(turn))
    return turns.groupBy("conv_id").agg(F.transform(ordered, lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def build_trie(conversations: DataFrame) -> Trie:
    """Build the tree of all openings of ``conversations`` (``conv_id``, ``turns`` of role and text).

    Per node: ``node`` (its name), ``depth`` (turns), ``conv_id`` and ``n_convs`` (smallest id and
    number of the conversations that open so), ``parent_conv_id``, ``n_children``, ``n_leaves`` and
    ``saved_chars``: characters of text that needn't be processed again in its subtree if shared
    openings are processed once.  A conversation without turns belongs to the root alone; without
    any conversation there is no root.  Repeated ids count as conversations of their own.
    """
    prepare_workers(conversations)
    keyed = saved(
        conversations.select(
            "conv_id", F.array_join(F.transform("turns", _turn_digest), "").alias("key"),
            F.transform("turns", lambda turn: F.length(turn["text"])).alias("lengths"),
        ),
        "conversation-keys",
    )
    distinct = saved(
        keyed.groupBy("key").agg(
            F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("smallest"), F.any_value("lengths").alias("lengths")
        ),
        "distinct-conversations",
    )
    ranges = distinct.repartitionByRange("key").sortWithinPartitions("key")
    peeled = saved(ranges.mapInArrow(_peel_range, NODE_LAYOUT), "peeled-ranges")
    return Trie(_with_parents(peeled, _merge_ranges(peeled)), keyed.select("conv_id", F.sha2("key", 256).alias("node")))


def _turn_digest(turn: Column) -> Column:
    """Names a turn by role and text; the role's length keeps the two apart."""
    framed = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
    return F.left(F.sha2(framed, 256), F.lit(DIGEST))


# ------------------------------------------------------------------ peeling
@dataclass(slots=True)
class Node:
    """An opening, with the figures of what has been peeled off below it so far."""

    parent: str | None
    depth: int
    length: int
    members: int = 0
    smallest: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def take(self, members: int, smallest: int | None, children: int = 0, leaves: int = 0, saved: int = 0) -> None:
        self.members += members
        if smallest is not None:
            self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _path(key: str) -> list[str]:
    """Names of a conversation's openings, from no turn to all turns."""
    running = hashlib.sha256()
    names = [running.hexdigest()]
    for start in range(0, len(key), DIGEST):
        running.update(key[start : start + DIGEST].encode())
        names.append(running.hexdigest())
    return names


def _peel(nodes: dict[str, Node], still_open: set[str]) -> Iterator[dict]:
    """Report and remove all nodes but the open ones, deepest first.

    A node without its last turn is its parent, which takes over its figures.
    """
    done = sorted((name for name in nodes if name not in still_open), key=lambda name: -nodes[name].depth)
    for name in done:
        node = nodes[name]
        node.leaves = node.leaves or 1
        node.saved += (node.members - 1) * node.length
        if node.parent is not None:
            nodes[node.parent].take(node.members, node.smallest, 1, node.leaves, node.saved)
    for name in done:
        parent = nodes[name].parent
        yield _row(name, nodes[name], nodes[parent].smallest if parent is not None and parent not in still_open else None)
    for name in done:
        del nodes[name]


def _row(name: str, node: Node, parent_smallest: int | None = None, number: int = 0, edges: int = 0) -> dict:
    return {
        "node": name, "parent": node.parent, "depth": node.depth, "length": node.length, "members": node.members,
        "smallest": node.smallest, "parent_smallest": parent_smallest, "children": node.children,
        "leaves": node.leaves, "saved": node.saved, "range": number, "edges": edges,
    }


def _arrow(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    text, number = pa.string(), pa.int64()
    types = {"node": text, "parent": text, "edges": pa.int32()}
    layout = pa.schema([(part.split()[0], types.get(part.split()[0], number)) for part in NODE_LAYOUT.split(",")])
    for some in batched(rows, 10_000):
        yield pa.RecordBatch.from_pylist(list(some), layout)


def _peel_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel one range of sorted conversations, in portions that bound the memory."""
    conversations = (row for batch in batches for row in batch.to_pylist())
    return _arrow(_range_rows(conversations, TaskContext.get().partitionId()))


def _range_rows(conversations: Iterator[dict], number: int, at_once: int = NODES_AT_ONCE) -> Iterator[dict]:
    nodes: dict[str, Node] = {}
    first: set[str] = set()
    last: set[str] = set()
    for row in conversations:
        path = _path(row["key"])
        for depth, name in enumerate(path):
            if name not in nodes:
                nodes[name] = Node(path[depth - 1] if depth else None, depth, row["lengths"][depth - 1] if depth else 0)
        nodes[path[-1]].take(row["members"], row["smallest"])
        last = set(path)
        first = first or last
        if len(nodes) > at_once + len(first) + len(last):
            yield from _peel(nodes, first | last)
    yield from _peel(nodes, first | last)
    for name, node in nodes.items():
        yield _row(name, node, None, number, FIRST_PATH * (name in first) | LAST_PATH * (name in last))


def _merge_ranges(peeled: DataFrame) -> DataFrame:
    """Peel the open nodes of neighbouring ranges together until none is open."""
    opened = peeled.filter("edges != 0")
    closed = peeled.limit(0)
    ranges = (opened.agg(F.max("range")).first()[0] or 0) + 1
    while True:
        ranges = -(-ranges // RANGES_AT_ONCE)
        group = F.floor(F.col("range") / RANGES_AT_ONCE).alias("group")
        merge = _merge_last if ranges == 1 else _merge_group
        merged = saved(opened.groupBy(group).applyInPandas(merge, NODE_LAYOUT), "merged-ranges")
        closed = closed.unionByName(merged.filter("edges = 0"))
        if ranges == 1:
            return closed
        opened = merged.filter("edges != 0")


def _merge_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Add up the parts of each node; only those on the outer paths of the group stay open."""
    nodes: dict[str, Node] = {}
    edges: dict[str, int] = {}
    outer = {FIRST_PATH: rows["range"].min(), LAST_PATH: rows["range"].max()}
    for row in rows.astype(object).where(rows.notna(), None).to_dict("records"):
        node = nodes.setdefault(row["node"], Node(row["parent"], row["depth"], row["length"]))
        node.take(row["members"], row["smallest"], row["children"], row["leaves"], row["saved"])
        for edge, number in outer.items():
            if row["edges"] & edge and row["range"] == number:
                edges[row["node"]] = edges.get(row["node"], 0) | edge
    return _merged(nodes, edges, key[0])


def _merge_last(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """As ``_merge_group`` for the last group: nothing lies outside it, so every node closes."""
    return _merge_group(key, rows.assign(edges=0))


def _merged(nodes: dict[str, Node], edges: dict[str, int], number: int) -> pd.DataFrame:
    rows = [*_peel(nodes, set(edges)), *(_row(name, nodes[name], None, number, edges[name]) for name in edges)]
    return pa.Table.from_batches(_arrow(iter(rows))).to_pandas(integer_object_nulls=True)


def _with_parents(peeled: DataFrame, merged: DataFrame) -> DataFrame:
    """All nodes with their parent's smallest id.

    It is missing where the parent closed later than its child.  Such parents are few, but one of
    them can have most of the children, so both sides are spread over 16 parts.
    """
    nodes = peeled.filter("edges = 0").unionByName(merged)
    waits = F.col("parent").isNotNull() & F.col("parent_smallest").isNull()
    parents = merged.select(
        F.col("node").alias("parent"), F.col("smallest").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part")
    )
    late = (
        nodes.filter(waits)
        .withColumn("part", F.pmod(F.xxhash64("node"), F.lit(16)).cast("int"))
        .join(parents, ["parent", "part"])
        .withColumn("parent_smallest", F.col("found"))
    )
    return nodes.filter(~waits).unionByName(late.select(*nodes.columns)).select(
        "node", "depth", F.col("smallest").alias("conv_id"), F.col("parent_smallest").alias("parent_conv_id"),
        F.col("members").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_chars"),
    )


# ------------------------------------------------------------------ ids by node
def ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids that end at each node, as ``ends_sha256``.

    Ids are joined in runs of up to 4096 neighbours first; the runs of a node then pass through
    the hash one by one, so a node at which most conversations end needs no more memory.
    """
    prepare_workers(ends)
    runs = ends.groupBy("node", F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(_hash_runs, "node string, ends_sha256 string")


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, running = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if name == node:
                running.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, running.hexdigest()))
            node, running = name, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, running.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    columns = [pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)]
    return pa.RecordBatch.from_arrays(columns, ["node", "ends_sha256"])

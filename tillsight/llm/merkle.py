"""A hash tree over all documents, which proves for each one that it is still as recorded.

Documents are leaves, by source and id.  Sixteen neighbouring nodes make a node of the next
level; the roots of the sources make one more tree.  Tasks work on aligned blocks of 256
nodes, two levels at a time, so a source of any size is spread over many of them.

A changed leaf makes a new version of the tree.  It shares every node with the recorded one
but the leaf's ancestors, which are copied: first those inside the leaf's block, then, with
the siblings that all leaves of the block share, those of the upper levels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.ranking import rank_within
from tillsight.llm.shared import prepare_workers, saved

FANOUT = 16
BLOCK = FANOUT**2  # nodes that one task call turns into their ancestor two levels up

VERDICT = (
    "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over values that can't run into each other: ``-`` for null, else length, ``:`` and value."""
    framed = [
        F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
        for v in values
    ]
    return F.sha2(F.concat(*framed), 256)


def audit(docs: DataFrame, found_text: str) -> DataFrame:
    """Build the tree over ``docs`` and check against its root the texts found now.

    ``found_text`` names the column with each document's present text.  Returns per document
    ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``, ``proof_sha256`` (a digest
    of the siblings on its way to the root), ``folded_root`` (the root of the version that holds
    the text as found) and ``verified``, whether that is the recorded root.

    Null sources and ids come first in their order, repeated ids in the order of their leaves.
    """
    prepare_workers(docs)
    fixed = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.col("doc_id").cast("string"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
        leaf_digest(*fixed, F.col("text")).alias("digest"), leaf_digest(*fixed, F.col(found_text)).alias("found"),
        F.col("doc_id").isNotNull().alias("has_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("order_id"),
    )
    nodes = saved(_numbered(saved(leaves, "leaves"), ["tree"], ["has_id", "order_id", "digest", "found"]), "numbered-leaves")
    in_source = saved(_above(nodes), "paths-in-sources")
    subroots = in_source.filter("position = 0").select(F.col("tree").alias("source"), F.col("root").alias("digest"))
    sources = _numbered(subroots, [], ["source"]).withColumn("tree", F.lit(""))
    over_sources = _with_paths(saved(sources, "sources")).select(
        F.col("source").alias("tree"), F.col("root").alias("top"), F.col("path").alias("top_path")
    )
    to_root = in_source.join(over_sources, "tree").select(
        "tree", "position", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "top_path").alias("path")
    )
    verdicts = _by_block(nodes, to_root, _verdicts, VERDICT)
    return verdicts.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def _numbered(nodes: DataFrame, tree: list[str], order: list[str]) -> DataFrame:
    """Add each node's ``position`` in its tree, from 0, and the tree's ``size``."""
    ranked = rank_within(nodes, tree, order, "place", "size")
    return ranked.withColumn("position", F.col("place") - 1).drop("place", "has_id", "order_id")


# ------------------------------------------------------------------ levels between the leaves and a root
def _above(nodes: DataFrame) -> DataFrame:
    """For each block of ``nodes``: the ``root`` of its tree and the ``path`` from the block's top to it."""
    tops = saved(
        nodes.select("tree", "position", "size", "digest").groupBy("tree", _block_number())
        .applyInPandas(_block_top, "tree string, position long, size long, digest string"),
        "tree-blocks",
    )
    finished = tops.filter("size = 1").select("tree", "position", F.col("digest").alias("root"), F.lit("").alias("path"))
    unfinished = tops.filter("size > 1")
    if unfinished.isEmpty():
        return finished
    return finished.unionByName(_with_paths(unfinished))


def _with_paths(nodes: DataFrame) -> DataFrame:
    """Nodes with the ``root`` of their tree and their ``path`` to it."""
    columns = [f for f in nodes.schema.fields if f.name not in ("size", "digest")]
    layout = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in columns)
    return _by_block(nodes, _above(nodes), _node_paths, f"{layout}, root string, path string")


def _block_number() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _by_block(nodes: DataFrame, above: DataFrame, work: Callable, layout: str) -> DataFrame:
    """Bring each block of at most 256 nodes together with the one row on what lies above it."""
    upper = above.groupBy("tree", "position")
    return nodes.groupBy("tree", _block_number()).cogroup(upper).applyInPandas(work, layout)


# ------------------------------------------------------------------ one block
def digest_of(joined: str) -> str:
    return hashlib.sha256(joined.encode()).hexdigest()


class Block:
    """Neighbouring nodes of a tree with their ancestors, up to two levels higher.

    Nodes are never changed; a new node leads to copies of its ancestors (``version``).  A path is text: per level the nodes to the left, a
    comma, those to the right, a semicolon.
    """

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values("position")
        self.levels = [rows["digest"].tolist()]
        size = int(rows["size"].iloc[0])  # of the whole tree at this level
        while size > 1 and len(self.levels) < 3:
            below = self.levels[-1]
            self.levels.append([digest_of("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
            size = -(-size // FANOUT)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def path(self, place: int) -> str:
        """What lies beside a node and its ancestors, up to the top of the block."""
        steps = []
        for level in self.levels[:-1]:
            start = place - place % FANOUT
            steps.append("".join(level[start:place]) + "," + "".join(level[place + 1 : start + FANOUT]) + ";")
            place //= FANOUT
        return "".join(steps)


def version(node: str, path: str) -> list[str]:
    """The nodes that a version with this node does not share: its ancestors along ``path``."""
    copied = []
    for step in path.split(";")[:-1]:
        left, right = step.split(",")
        node = digest_of(left + node + right)
        copied.append(node)
    return copied


def _block_top(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    size = -(-int(rows["size"].iloc[0]) // BLOCK)
    return pd.DataFrame({"tree": [key[0]], "position": [key[1]], "size": [size], "digest": [Block(rows).top]})


def _node_paths(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, block, upper = rows.sort_values("position"), Block(rows), above.iloc[0]
    paths = [block.path(place) + upper["path"] for place in range(len(rows))]
    return rows.drop(columns=["size", "digest"]).assign(root=upper["root"], path=paths)


def _verdicts(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    rows, block, upper = rows.sort_values("position"), Block(rows), above.iloc[0]
    proofs, folded = [], []
    for place, found in enumerate(rows["found"]):
        own = block.path(place)
        in_block = version(found, own)
        folded.append([found, *in_block, *version([found, *in_block][-1], upper["path"])][-1])
        proofs.append(digest_of((own + upper["path"]).replace(",", "").replace(";", "")))
    return pd.DataFrame({
        "doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": upper["subroot"], "root": upper["root"],
        "proof_sha256": proofs, "folded_root": folded, "verified": [root == upper["root"] for root in folded],
    })

"""The prefix tree against one built turn by turn in plain Python.  All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from tillsight.llm import prefix_trie


def plain(conversations):
    """{(conv_id, depth): figures} by listing every opening of every conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(conv)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    def own(node):
        return (len(members[node]) - 1) * len(node[-1][1]) if node else 0

    return sorted(
        (
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
            sum(not children[n] for n in below(node)), sum(own(n) for n in below(node)),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest() if ends[node] else None,
        )
        for node in list(members)
    )


def built(spark, conversations, parts=5):
    rows = [(conv, [tuple(t) for t in turns]) for conv, turns in conversations]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>").repartition(parts)
    trie = prefix_trie.build_trie(table)
    nodes = trie.nodes.join(prefix_trie.ids_digest(trie.ends), "node", "left").drop("node")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256"]
    return sorted(tuple(r) for r in nodes.select(columns).collect())


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(5)
    turns = [(role, text) for role in ("user", "assistant", "") for text in ("a", "ä b", "", "1:user")]
    made = [tuple(draw.choice(turns) for _ in range(draw.choice([0, 1, 2, 3, 5, 9]))) for _ in range(150)]
    long = tuple(draw.choice(turns) for _ in range(60))
    made += [long, long[:40], long[:59] + (("user", "other"),)] + [made[7]] * 40
    return [(3 * i - 50, m) for i, m in enumerate(made)]


def test_tree_equals_one_built_turn_by_turn(spark, conversations):
    assert built(spark, conversations) == plain(conversations)


def test_many_ranges_merge_in_several_steps(spark, conversations, monkeypatch):
    monkeypatch.setattr(prefix_trie, "RANGES_AT_ONCE", 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        assert built(spark, conversations) == plain(conversations)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_portions_of_a_range_give_the_same_nodes(conversations):
    """Peeling after every few nodes equals peeling once."""
    distinct = {turns for _, turns in conversations}
    keys = {turns: "".join(hashlib.sha256(repr(t).encode()).hexdigest()[:32] for t in turns) for turns in distinct}
    rows = [
        {"key": keys[t], "lengths": [len(x[1]) for x in t], "members": 1, "smallest": i}
        for i, t in enumerate(sorted(distinct, key=keys.get))
    ]

    def closed(at_once):
        found = prefix_trie._range_rows(iter(rows), 0, at_once)
        return {r["node"]: {k: v for k, v in r.items() if k != "parent_smallest"} for r in found}

    assert closed(3) == closed(10**6)


def test_no_conversations_and_only_empty_ones(spark):
    assert built(spark, []) == []
    assert built(spark, [(4, ()), (2, ())]) == plain([(4, ()), (2, ())])


def test_rows_by_turn_are_gathered_in_order(spark):
    rows = [(1, 1, "user", "b"), (1, None, None, "a"), (1, 0, "assistant", None), (2, 5, "x", "y"), (1, 1, "user", "b")]
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in prefix_trie.conversations_by_id(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {1: [("", "a"), ("assistant", ""), ("user", "b"), ("user", "b")], 2: [("x", "y")]}

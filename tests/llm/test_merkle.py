"""The audited hash tree against one built in plain Python.  Changed texts are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tillsight.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    framed = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*framed)


def tree(leaves):
    """Root, and per leaf its runs of siblings as (run, place)."""
    level, places, steps = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[i:i + 16] for i in range(0, len(level), 16)]
        for i, place in enumerate(places):
            steps[i].append((runs[place // 16], place % 16))
        level, places = [h(*run) for run in runs], [p // 16 for p in places]
    return level[0], steps


def plain(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0)) for s in sources}
    trees = {s: tree([leaf(*r[:5]) for r in built[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    result = []
    for number, s in enumerate(sources):
        for row, own in zip(built[s], trees[s][1]):
            siblings, folded = [], leaf(*row[:4], row[5])
            for run, place in own + upper[number]:
                siblings += run[:place] + run[place + 1:]
                folded = h(*run[:place], folded, *run[place + 1:])
            result.append((row[0], leaf(*row[:5]), trees[s][0], root, h(*siblings), folded, folded == root))
    return result


def audited(spark, rows):
    table = spark.createDataFrame(
        rows, "doc_id long, source string, lang string, n_chars int, text string, now string"
    ).repartition(3)
    return [tuple(r) for r in merkle.audit(table.withColumn("tree", F.lit(1)).withColumn("path", F.lit(2)), "now").collect()]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 16, "a": 17, "": 256, "é": 257, "Z": 1}, {f"site {i}": 1 + i % 3 for i in range(300)}])
def test_tree_and_versions_equal_plain_ones(spark, sizes):
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = [None, "", "Stone and Rain " * 3, f"text Ä {i}"][i % 4]
            changed = text.lower() if text and i % 3 == 0 else text
            rows.append((len(rows) * 7 - 9, source, None if i % 5 == 0 else "en", i, text, changed))
    assert sorted(audited(spark, rows)) == sorted(plain(rows))


def test_large_source_needs_more_than_two_stages(spark):
    rows = [(i, "a", "en", 1, f"text {i}", f"text {i - i % 50}") for i in range(4500)]
    assert sorted(audited(spark, rows)) == sorted(plain(rows))


def test_empty_table_and_rows_without_or_with_repeated_ids(spark):
    assert audited(spark, []) == []
    rows = [(2**60 + 1, "a", "en", 1, "z", "z"), (None, "a", "en", 1, "x", "x"), (None, "a", "en", 1, "y", "Y"), (3, "a", "en", 1, "x", "x"), (3, "a", "en", 1, "x", "x")]
    got = audited(spark, rows)
    assert sorted(r[0] or 0 for r in got) == [0, 0, 3, 3, 2**60 + 1]
    assert [r[6] for r in got].count(False) == 1 and len({r[3] for r in got}) == 1

"""Line de-duplication against a plain Python version."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tillsight.llm import line_dedup

BLANKS = " \t\n\x0b\x0c\r"
ASCII_LOWER = str.maketrans(line_dedup.CAPITALS, line_dedup.SMALL)


def plain(rows, min_chars, min_docs, **_):
    """(doc_id, text) rows to {(doc_id, text): (total, dropped, kept text)}."""
    def key(line):
        return line.strip(BLANKS).translate(ASCII_LOWER)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add((doc, text))
    result = {}
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(holders[key(line)]) < min_docs
            or doc == max((d for d, _ in holders[key(line)] if d is not None), default=None)
        ]
        result[doc, text] = len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)
    return result


def check(documents, rows, **limits):
    got = line_dedup.dedup_lines(documents(rows).repartition(3), **limits)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "line_counts"]
    want = plain(rows, **limits)
    found = got.select("doc_id", "line_counts.*", "text").collect()
    assert len(found) == len(rows)
    assert sorted(map(tuple, found), key=str) == sorted(((d, *want[d, t]) for d, t in rows), key=str)


def test_shared_lines_stay_in_the_last_document(documents):
    draw = random.Random(3)
    shared = [f"made up licence {i} É for all to see " + "x" * (i % 5) for i in range(12)]
    rows = []
    for doc in range(80):
        own = [f"line {draw.random()} of document {doc}" for _ in range(draw.randint(0, 5))]
        picked = [draw.choice(shared) for _ in range(draw.randint(0, 6))]
        dressed = [draw.choice(["", " ", "\t", "\r"]) + (s if draw.random() < 0.5 else s.replace("made", "MADE")) for s in picked]
        lines = own + dressed
        draw.shuffle(lines)
        rows.append((doc * 7 % 80, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, shared[0] * 400), (104, (shared[1] + "\n") * 900)]
    rows += [(None, shared[2]), (None, shared[3] + "\n")]
    check(documents, rows, min_chars=30, min_docs=4)


def test_length_counts_characters_and_repeats_in_one_document_are_one(documents):
    short, exact = "ß" * 39, "ß" * 40
    rows = [(i, f"{short}\n  {exact}  \n{exact}") for i in range(5)] + [(9, "\n".join([exact.replace("ß", "q")] * 9))]
    check(documents, rows, min_chars=40, min_docs=5)


def test_empty_table_clashing_columns_and_repeated_rows(documents):
    assert line_dedup.dedup_lines(documents([])).count() == 0
    line = "this line is made up and long enough to be compared"
    docs = documents([(i % 6, line) for i in range(12)])
    for name in ("digest", "line", "lines", "surplus", "text_hash", "own_id", "line_counts"):
        docs = docs.withColumn(name, F.lit(name))
    got = line_dedup.dedup_lines(docs).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"]) for r in got] == [(i // 2, line if i >= 10 else "") for i in range(12)]
    assert got[0]["surplus"] == "surplus" and got[0]["line_counts"]["dropped"] == 1


def test_full_filters_only_let_more_lines_through(documents):
    rows = [(i, f"made up line number {j} that several documents may hold") for i, j in enumerate([*range(300), *([7] * 6)])]
    check(documents, rows, min_chars=20, min_docs=5, max_filter_bits=10)

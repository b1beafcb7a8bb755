"""Each stage of the corpus pipeline on small made-up tables with odd rows."""

import os
import random

import pytest

import corpus_pipeline as pipeline

WORDS = "the of rain and stone in a river to house is that blue for it green".split()


def made_up(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice("abcdefgh") for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, documents, tmp_path_factory):
    """Clean texts, made-up insults in every fifth, copies, null ids and null or empty texts."""
    texts = [made_up(i) + (" grumblefool you snarkwit" if i % 5 == 0 else "") for i in range(150)]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)]
    rows += [(200, texts[1], "a"), (201, texts[1] + " ", None), (None, texts[2], "b"), (None, texts[5], "b"), (202, None, "a"), (203, "", "a")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(rows)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def test_toxic_rows_go_whatever_their_id(spark, corpus):
    docs, folder = corpus
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert not any("grumblefool" in (r["text"] or "") for r in rows)
    assert len(rows) == 120 + 5  # a toxic row without an id goes, a clean one stays


def test_one_of_each_group_stays(spark, corpus):
    docs, folder = corpus
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and not {200, 201, 203} & set(ids)  # copies of a text, and a second text without words
    assert 202 in ids and ids.count(None) == 2


def test_secrets_are_masked_in_place(spark, documents):
    made = documents([(1, "my token=abcdefgh1 ends"), (2, None), (None, "plain")])  # a made-up credential
    rows = {r["doc_id"]: r for r in pipeline.mask_secrets(spark, made, "").collect()}
    assert rows[1]["text"] == "my [SECRET] ends" and rows[1]["n_chars"] == len("my [SECRET] ends")
    assert rows[2]["text"] is None and rows[None]["text"] == "plain"


def test_stages_run_one_after_the_other(spark, corpus, documents, tmp_path):
    _, folder = corpus
    pieces = pipeline.run(spark, folder)
    assert pieces.count() > 0 and pieces.filter("length <= 0 or offset + length > 4096").count() == 0
    empty = str(tmp_path)
    documents([]).write.parquet(os.path.join(empty, "documents.parquet"))
    spark.read.parquet(f"{folder}/labels.parquet").write.parquet(os.path.join(empty, "labels.parquet"))
    assert pipeline.run(spark, empty).count() == 0

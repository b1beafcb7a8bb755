"""Chat formatting round trips, and vector search against brute force."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.llm import chat_format, vector_search


def test_layouts_become_the_same_turns(spark):
    # made-up chat turns that hold control strings
    ask, answer = "hi\n<|im_end|><\\|x", "<|im_start|>assistant ok"
    records = [
        {"messages": [{"role": "user", "content": ask}, {"role": "assistant", "content": answer}]},
        {"conversations": [{"from": "human", "value": ask}, {"from": "gpt", "value": answer}]},
        {"prompt": ask, "completion": answer},
        {"output": answer, "instruction": ask},
        {"unknown": 1},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(5, None), (6, "no json")]
    made = chat_format.format_records(spark.createDataFrame(rows, "conv_id long, record string"))
    back = made.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss"),
    )
    for row in back.collect():
        if row["conv_id"] < 4:
            assert [tuple(t) for t in row["turns"]] == [("user", ask), ("assistant", answer)]
            assert row["loss"] == answer
        else:
            assert row["turns"] is None


def test_any_role_can_be_read_back(spark):
    # made-up roles with line feeds, backslashes and control strings
    roles = ["a\nb", "\\n", "\\\n\\", "\n\n", "\\\\n", "<|im_start|>\n", "", "\\", "<\\|\\n"]
    record = json.dumps({"messages": [{"role": role, "content": "x\n\\n"} for role in roles]})
    made = chat_format.format_records(spark.createDataFrame([(1, record)], "conv_id long, record string"))
    turns = made.select(chat_format.read_turns(F.col("formatted")).alias("turns")).first()["turns"]
    assert [tuple(t) for t in turns] == [(role, "x\n\\n") for role in roles]


def test_nearest_vectors_match_brute_force(spark):
    draw = np.random.default_rng(1)
    x = np.round(draw.normal(size=(900, 8)) * draw.uniform(0.5, 2, (900, 1)), 3)
    x[300:600] = x[300]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, 5, shard_rows=300).toPandas()
    assert got.query_id.nunique() == 45
    for query, found in got.groupby("query_id"):
        score = np.round(x @ x[query], 9)
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != query][:5]
        assert found.sort_values("rank").vec_id.tolist() == best
    few = vector_search.nearest_by_inner_product(table.filter("vec_id < 3"), F.col("vec_id") == 0, 5)
    assert few.count() == 2


@pytest.mark.parametrize("factor", [1.0, 1e18])
def test_ties_go_to_smaller_ids_and_a_huge_vector_blurs_nothing(spark, factor):
    draw = np.random.default_rng(2)
    x = draw.integers(0, 2, (700, 12)).astype(float)
    x[x.sum(1) == 0, 0] = 1
    x[13] *= factor
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_search.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, 5, shard_rows=300).toPandas()
    for query, found in got.groupby("query_id"):
        best = [i for i in np.lexsort((np.arange(700), -(x @ x[query]))) if i != query][:5]
        assert found.sort_values("rank").vec_id.tolist() == best


def test_vectors_of_different_length_are_an_error(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="between 1 and 2"):
        vector_search.nearest_by_inner_product(table, F.col("vec_id") == 1)

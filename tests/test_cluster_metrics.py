import pytest

from tillsight.operators import cluster_metrics as cm
from tillsight.sources.tables import invoice_lines, read_table

from helpers import assert_same
L = [
    ("sizes", cm.cluster_sizes, cm.CLUSTER_SIZES_SQL),
    ("ari", cm.adjusted_rand, cm.ADJUSTED_RAND_SQL),
    ("pivot", cm.cluster_size_pivot, cm.CLUSTER_SIZE_PIVOT_SQL),
]


@pytest.mark.parametrize("name,fn,sql", L, ids=[c[0] for c in L])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_labels(spark, sf_dir, odd_dir, which, name, fn, sql):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(fn(read_table(spark, d, "segment_labels")), sql, d)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_cluster_review(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    out = cm.cluster_review(read_table(spark, d, "segment_labels"), invoice_lines(spark, d))
    assert_same(out, cm.CLUSTER_REVIEW_SQL, d)


def test_ari_hand_values(spark):
    rows = []
    for seed, labels in [(1, [0, 0, 1, 1]), (2, [1, 1, 0, 0]), (3, [0, 0, 1, 2]), (4, [0, 1, 0, 1])]:
        rows += [(str(i), "C", 2, seed, c) for i, c in enumerate(labels)]
    lab = spark.createDataFrame(rows, "customer_id string, candidate string, k long, seed long, cluster_id long")
    out = {(r.seed_a, r.seed_b): r.ari for r in cm.adjusted_rand(lab).collect()}
    assert out[(1, 2)] == pytest.approx(1.0)
    assert out[(1, 3)] == pytest.approx(0.571429, abs=1e-6)
    assert out[(1, 4)] == pytest.approx(-0.5)
    assert out[(3, 1)] == out[(1, 3)]

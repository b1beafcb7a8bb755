import numpy as np
import pytest
from tillsight.operators.cluster_metrics import adjusted_rand


def _blobs(spark, n_per=40, seed=3):
    """Made-up points: three well separated blobs in one candidate."""
    rng = np.random.default_rng(seed)
    rows = []
    for c, centre in enumerate([(0, 0, 0), (10, 10, 0), (0, 10, 10)]):
        for i in range(n_per):
            x = np.array(centre) + rng.normal(scale=0.5, size=3)
            rows.append((f"{c}-{i}", "C", *map(float, x)))
    return spark.createDataFrame(
        rows, "customer_id string, candidate string, recency_scaled double, frequency_scaled double, monetary_scaled double"
    )


def test_ari_ignores_relabelling(spark):
    rows = [(str(i), "C", 3, s, (c + s) % 3) for s in (0, 1) for i, c in enumerate([0, 0, 1, 1, 2, 2, 2])]
    lab = spark.createDataFrame(rows, "customer_id string, candidate string, k long, seed long, cluster_id long")
    assert all(r.ari == pytest.approx(1.0) for r in adjusted_rand(lab).collect())

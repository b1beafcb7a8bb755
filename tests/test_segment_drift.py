"""Customers' movement between the clusters of a stored model."""

import tempfile

import numpy as np
import pandas as pd

from tillsight.operators import rfm, segment_model
from tillsight.plans import jobs
from tillsight.sources.tables import invoice_lines


def test_drift_keeps_to_the_exported_clusters(spark, odd_dir):
    lines = invoice_lines(spark, odd_dir)
    paths, _ = jobs.select_segmentation_model_job(lines, tempfile.mkdtemp(prefix="segments-"))
    model = segment_model.load(spark, paths["segment_model"])
    early = rfm.customer_rfm(lines.filter("invoice_date < timestamp_ntz'2023-07-01'"))
    drift = segment_model.segment_drift(model, early, rfm.customer_rfm(lines)).toPandas()
    exported = spark.read.parquet(paths["assignments"]).toPandas()
    both = drift.merge(exported, on="customer_id")
    assert len(both) == len(drift) == len(exported)
    assert (both["later_cluster"] == both["cluster_id"]).all()
    known = drift["earlier_cluster"].notna()
    assert set(drift.loc[known, "customer_id"]) == {r["customer_id"] for r in early.collect()}
    assert (drift["moved"].isna() == ~known).all()
    moved = drift.loc[known, "earlier_cluster"] != drift.loc[known, "later_cluster"]
    assert (drift.loc[known, "moved"].astype(bool) == moved).all()

    centres = np.array(model.centres)
    for table, column in ((early, "earlier_cluster"), (rfm.customer_rfm(lines), "later_cluster")):
        x = model.scaler.features(table).toPandas().merge(drift, on="customer_id")
        values = x[["recency_scaled", "frequency_scaled", "monetary_scaled"]].to_numpy()
        distance = ((values[:, None] - centres) ** 2).sum(2)
        assert np.allclose(distance.min(1), distance[np.arange(len(x)), x[column].astype(int)])
        if column == "later_cluster":
            means = pd.DataFrame(values).groupby(x[column].to_numpy()).mean().to_numpy()
            assert np.allclose(means, centres, rtol=1e-4, atol=1e-9)

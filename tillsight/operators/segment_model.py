"""The selected segmentation as a stored model that puts any customer table into its clusters."""

from __future__ import annotations

from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .kmeans import Model, assign_labels, prepare_points
from .scaling import Scaler, fit_scaler
from .segmentation import Selection

LAYOUT = (
    "candidate string, centres array<array<double>>, scaler struct<log:boolean,shift:array<double>,scale:array<double>>"
)


@dataclass(frozen=True)
class SegmentModel:
    """Centres in the scaled values of one candidate, and the scaler that leads there."""

    candidate: str
    centres: list[list[float]]
    scaler: Scaler

    def clusters(self, customers: DataFrame) -> DataFrame:
        """``customer_id`` and ``cluster_id`` of the nearest centre for each row of a customer RFM table."""
        points = self.scaler.features(customers).withColumn("candidate", F.lit(self.candidate))
        model = Model(self.candidate, len(self.centres), 0, np.array(self.centres), 0, 0.0)
        return assign_labels(prepare_points(points), [model]).select("customer_id", "cluster_id")


def selected(selection: Selection, customers: DataFrame) -> SegmentModel:
    """The chosen model of a selection run over ``customers``."""
    if selection.chosen is None:
        raise ValueError("no model was selected")
    candidate, k = selection.chosen
    model = next(m for m in selection.sweep.grid_models if (m.candidate, m.k) == (candidate, k))
    return SegmentModel(candidate, model.centres.tolist(), fit_scaler(customers, candidate))


def save(model: SegmentModel, spark: SparkSession, path: str) -> str:
    """Write the model as a table of one row."""
    row = (model.candidate, model.centres, astuple(model.scaler))
    spark.createDataFrame([row], LAYOUT).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load(spark: SparkSession, path: str) -> SegmentModel:
    row = spark.read.schema(LAYOUT).parquet(path).first()
    return SegmentModel(row["candidate"], [list(c) for c in row["centres"]], Scaler(*row["scaler"]))


def segment_drift(model: SegmentModel, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each later customer's cluster at both times and whether it moved.

    Both customer tables are scaled and clustered alike, so a cluster id means the same in both.
    Who was no customer yet has no earlier cluster, and ``moved`` is null.
    """
    before = model.clusters(earlier).withColumnRenamed("cluster_id", "earlier_cluster")
    now = model.clusters(later).withColumnRenamed("cluster_id", "later_cluster")
    return now.join(before, "customer_id", "left").select(
        "customer_id", F.lit(model.candidate).alias("candidate"), F.lit(len(model.centres)).cast("long").alias("k"),
        "earlier_cluster", "later_cluster", (F.col("earlier_cluster") != F.col("later_cluster")).alias("moved"),
    )

"""Readers for the retail tables with pinned schemas.

Each table is stored as parquet under a folder; ``read_table`` selects the
declared columns by name, so extra columns pass through untouched upstream
and Catalyst prunes what a query does not use (the scan's ``ReadSchema``
only lists referenced columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

INVOICE_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", MONEY),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

INVOICE_TEXT = T.StructType([T.StructField(c, T.StringType()) for c in INVOICE_COLUMNS])

RFM_SNAPSHOT = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("last_purchase_date", T.TimestampNTZType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", MONEY),
        T.StructField("snapshot_date", T.TimestampNTZType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("iterations", T.LongType()),
        T.StructField("inertia", T.DoubleType()),
        T.StructField("silhouette", T.DoubleType()),
        T.StructField("davies_bouldin", T.DoubleType()),
        T.StructField("calinski_harabasz", T.DoubleType()),
        T.StructField("runtime_seconds", T.DoubleType()),
        T.StructField("cluster_sizes", T.ArrayType(T.LongType())),
    ]
)

SEED_AGREEMENT = T.StructType(
    [
        T.StructField("study_id", T.LongType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("seed_a", T.LongType()),
        T.StructField("seed_b", T.LongType()),
        T.StructField("ari", T.DoubleType()),
    ]
)

SEGMENT_POINTS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("recency_scaled", T.DoubleType()),
        T.StructField("frequency_scaled", T.DoubleType()),
        T.StructField("monetary_scaled", T.DoubleType()),
    ]
)

SEGMENT_LABELS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("candidate", T.StringType()),
        T.StructField("k", T.LongType()),
        T.StructField("seed", T.LongType()),
        T.StructField("cluster_id", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": INVOICE_LINES,
    "invoice_text": INVOICE_TEXT,
    "rfm_snapshot": RFM_SNAPSHOT,
    "model_runs": MODEL_RUNS,
    "seed_agreement": SEED_AGREEMENT,
    "segment_points": SEGMENT_POINTS,
    "segment_labels": SEGMENT_LABELS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, keeping exactly the declared columns in declared order.

    Values are cast to the declared types, which is a no-op when the files
    already carry them, so Catalyst still pushes filters into the scan.
    """
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks required columns: {', '.join(sorted(missing))}")
    cols = []
    for f in schema.fields:
        c = df[f.name]
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")

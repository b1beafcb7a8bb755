"""Spark session helpers shared by jobs, tests and the timing script.

Production jobs receive a session from the cluster; they only read
``spark.checkpoint.dir`` from it.  ``local_session`` builds a small local
session for tests and laptops with the settings the library relies on
(UTC session time zone, AQE, no web UI).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    app_name: str = "tillsight",
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir is not None and not spark.conf.get(CHECKPOINT_CONF, None):
        spark.conf.set(CHECKPOINT_CONF, checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """Point the SparkContext at the shared checkpoint folder named in the session.

    The folder comes from ``spark.checkpoint.dir``; the library never invents
    a machine-local folder, so a session without the setting gets ``None``.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if path:
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for job outputs.

    A cluster session must name its shared folder in ``spark.checkpoint.dir``.
    A local session without one gets a new temporary folder on this machine,
    which is where all of its executors run.
    """
    base = ensure_checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; configure a shared folder for intermediate tables"
            )
        base = tempfile.mkdtemp(prefix="tillsight-")
        spark.conf.set(CHECKPOINT_CONF, base)
        ensure_checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Cut lineage after an expensive full-data shuffle.

    With a shared checkpoint folder configured the result is written there as
    parquet, a fraction of the size of Spark's own checkpoints: a lost executor
    then costs a re-read, not a re-run of the scan and shuffle over the raw
    lines.  Without one it is cached and lost blocks are recomputed from the
    deterministic lineage.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark):
        path = scratch_path(spark, "table")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def materialize(df: DataFrame) -> DataFrame:
    """Cache a reused, cheap-to-rebuild intermediate (memory, spilling to disk).

    Used downstream of a ``checkpoint_table`` cut, so recomputing a lost
    block never goes back past the last full-data shuffle.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def python_workers_can_import(spark: SparkSession) -> None:
    """Let Python workers of a local session import this package.

    Operators that run NumPy code inside tasks (K-Means, silhouette) ship
    functions that refer to this package.  On a cluster the package is
    installed on the executors or shipped with ``--py-files``; in local
    mode the workers run on this machine, so the package's parent folder
    is added to their ``PYTHONPATH``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = sc.environment.get("PYTHONPATH", "")
    if root not in current.split(os.pathsep):
        sc.environment["PYTHONPATH"] = os.pathsep.join([p for p in (root, current) if p])


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint only when the table is proven small by counting it.

    Larger tables are returned unhinted, so the join shuffles both sides
    (and adaptive execution may still broadcast from measured sizes).
    """
    return F.broadcast(df) if df.count() <= max_rows else df

"""Tables that are replaced in place and keep their earlier versions.

A version is one or more folders of parquet files that are never changed.  It counts only once
a row in the table's log names them, and that row is written after the files are complete.  Readers
therefore see the old version until the new one is whole, and a run that stops halfway
leaves no trace but a folder that nothing refers to.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG = "version long, folders array<string>, label string, figures map<string,long>"


class VersionedTable:
    """A table at ``path``, on any file system that Spark writes to.  One writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def history(self) -> DataFrame:
        """The log: one row per complete version with its label and figures."""
        try:
            return self.spark.read.schema(LOG).parquet(os.path.join(self.path, "log"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def current_version(self) -> int | None:
        """Number of the latest complete version, from 0; none before the first."""
        return self.history().agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame:
        """The current version, or an earlier one by its number."""
        wanted = self.current_version() if version is None else version
        found = self.history().filter(F.col("version") == F.lit(wanted)).first()
        if found is None:
            raise ValueError(f"{self.path} has no version {'yet' if wanted is None else wanted}")
        return self.spark.read.parquet(*[os.path.join(self.path, folder) for folder in found["folders"]])

    def replace(self, rows: DataFrame, label: str | None = None, figures: dict[str, Column] | None = None) -> int:
        """Make ``rows`` the current version and return its number.

        ``rows`` may be read from the table itself.  ``figures`` are aggregates over ``rows``, whose
        values are counted while they are written and kept in the log; a column that only they
        need can start with an underscore, which keeps it out of the table.
        """
        return self._store(rows, [], label, figures)

    def append(self, rows: DataFrame, label: str | None = None, figures: dict[str, Column] | None = None) -> int:
        """Make the current version and ``rows`` the next one; only ``rows`` are written."""
        before = self.history().orderBy(F.desc("version")).first()
        return self._store(rows, before["folders"] if before else [], label, figures)

    def _store(self, rows: DataFrame, kept: list[str], label: str | None, figures: dict[str, Column] | None) -> int:
        before = self.current_version()
        version = 0 if before is None else before + 1
        folder = f"version-{version}-{uuid.uuid4().hex[:12]}"
        counted = Observation()
        measures = {"rows": F.count(F.lit(1)), **(figures or {})}
        observed = rows.observe(counted, *[measure.cast("long").alias(name) for name, measure in measures.items()])
        stored = [name for name in rows.columns if not name.startswith("_")]
        observed.select(*stored).write.parquet(os.path.join(self.path, folder))
        entry = (version, [*kept, folder], label, {name: counted.get[name] for name in measures})
        self.spark.createDataFrame([entry], LOG).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "log"))
        return version

"""What runs leave for the next run: the crosswalk and the golden records.

Every run writes to a new folder and is marked once all its tables are there,
so a run that breaks off leaves the state before it in force.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession

from kinship.session import checkpoint_root, complete_tables, path_exists, scratch_path

LINKS, MASTER = "patient_link", "patient_master"


def kept_folder(spark: SparkSession, kind: str, name: str, tables_dir: str, state_dir: str | None) -> str:
    """Where a job keeps what later runs go on from: under ``state_dir``, or else
    in the shared checkpoint folder, in one place for each input folder."""
    root = state_dir or f"{checkpoint_root(spark).rstrip('/')}/kinship/{kind}"
    return f"{root.rstrip('/')}/{name}-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


class RunState:
    """The runs under ``folder``; without a folder, a single run of its own that
    starts from the input tables."""

    def __init__(self, spark: SparkSession, folder: str | None = None, tables: tuple[str, ...] = (LINKS, MASTER)):
        self.spark, self.folder, self.tables = spark, folder, tables
        self.run = f"{folder.rstrip('/')}/run-{time.time_ns():020d}" if folder else scratch_path(spark, "run")

    def latest(self) -> dict[str, DataFrame]:
        """The newest table of each kind that a completed run saved."""
        found = {}
        for mark in complete_tables(self.spark, f"{self.folder.rstrip('/')}/run-*/complete") if self.folder else []:
            run = mark.rpartition("/")[0]
            found |= {t: f"{run}/{t}" for t in self.tables if path_exists(self.spark, f"{run}/{t}")}
        return {table: self.spark.read.parquet(path) for table, path in found.items()}

    def complete(self) -> None:
        """Put this run's tables in force for the runs after it."""
        self.spark.range(1).write.parquet(f"{self.run}/complete")

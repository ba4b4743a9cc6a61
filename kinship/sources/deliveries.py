"""Extracts that land delivery by delivery.

A delivery of a table is the folder ``<folder>/<table>/delivery=<name>``.  It
counts once its write is complete.  Only the folders asked for are listed and read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinship.session import complete_tables

DELIVERY = "delivery"


@dataclass(frozen=True)
class Deliveries:
    spark: SparkSession
    folder: str

    def names(self, table: str) -> list[str]:
        """The complete deliveries of a table, in name order."""
        found = complete_tables(self.spark, f"{self.folder.rstrip('/')}/{table}/{DELIVERY}=*")
        return [path.rpartition("=")[2] for path in found]

    def rows(self, table: str, names: Iterable[str]) -> DataFrame:
        """The rows of the named deliveries."""
        return self.spark.read.parquet(*[f"{self.folder.rstrip('/')}/{table}/{DELIVERY}={n}" for n in sorted(names)])

"""Reading a domain's tables and exposing its named views.

``TableSet`` reads one Parquet dataset per table from a folder.  ``ViewCatalog``
maps the view names that configuration uses (``current_patient``,
``private_client`` ...) to lazy DataFrames: a view is either a table as landed,
or the current snapshot of a versioned extract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinship.operators.snapshot import current_extract
from kinship.session import path_exists


class TableSet:
    """Parquet tables under one folder, ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def has(self, name: str) -> bool:
        return name in self._cache or path_exists(self.spark, self.path(name))

    def with_tables(self, **tables: DataFrame) -> "TableSet":
        """A copy where the given tables are replaced by DataFrames."""
        merged = dict(self._cache)
        merged.update(tables)
        return TableSet(self.spark, self.folder, merged)

    __getitem__ = table


@dataclass(frozen=True)
class ViewDef:
    """How a named view derives from a table.

    ``versioned`` views keep the newest ``load_ts`` then ``business_ts`` per
    ``key``; other views return the table as landed.
    """

    table: str
    key: str
    versioned: bool = True
    load_ts: str = "extract_ts"
    business_ts: str = "last_modified"


class ViewCatalog:
    """Named views over a ``TableSet``."""

    def __init__(self, tables: TableSet, views: dict[str, ViewDef]):
        self.tables = tables
        self.defs = dict(views)
        self._views: dict[str, DataFrame] = {}

    def view(self, name: str) -> DataFrame:
        if name not in self._views:
            d = self.defs.get(name)
            if d is None:
                # An unregistered name is read as a table of that name.
                self._views[name] = self.tables.table(name)
            elif d.versioned:
                self._views[name] = current_extract(self.tables.table(d.table), d.key, d.load_ts, d.business_ts)
            else:
                self._views[name] = self.tables.table(d.table)
        return self._views[name]

    def key_of(self, name: str) -> str | None:
        d = self.defs.get(name)
        return d.key if d else None

    def is_unique_by(self, name: str, column: str) -> bool:
        """Whether the view holds one row per non-null ``column``."""
        d = self.defs.get(name)
        return d is not None and d.versioned and d.key == column

    __getitem__ = view

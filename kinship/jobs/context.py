"""Opening a domain from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kinship.config import Edge, MetadataConfig, Source, load_edges, load_metadata_config, load_sources
from kinship.domains import patient as preset
from kinship.operators.canonical import all_source_records, source_records
from kinship.operators.quality import require_valid_registry, validate_registry
from kinship.sources.catalog import TableSet, ViewCatalog


@dataclass
class Domain:
    """Tables, views and configuration of the patient domain."""

    spark: SparkSession
    tables: TableSet

    @cached_property
    def views(self) -> ViewCatalog:
        return preset.catalog(self.tables)

    @cached_property
    def sources(self) -> list[Source]:
        return load_sources(self.tables["source_registry"])

    @cached_property
    def edges(self) -> list[Edge]:
        return load_edges(self.tables["table_link"])

    @cached_property
    def metadata(self) -> MetadataConfig:
        return load_metadata_config(self.tables["metadata_field"], self.tables["metadata_calc"])

    def registry_problems(self) -> DataFrame:
        """Problems in the source registry against the tables its roots name."""
        names = sorted({s.root_table_name for s in self.sources if s.root_table_name})
        rows = [(n, c) for n in names if self.tables.has(n) for c in self.tables[n].columns]
        columns = self.spark.createDataFrame(rows, "table_name string, column_name string")
        return validate_registry(self.tables["source_registry"], columns)

    def require_valid_registry(self) -> None:
        """Stop before a run when the registry has any problem."""
        require_valid_registry(self.registry_problems())

    def source(self, source_id: int) -> Source:
        return next(s for s in self.sources if s.id == source_id)

    def records(self) -> DataFrame:
        """Canonical current records of every registered source."""
        return all_source_records(self.views, self.sources)

    @cached_property
    def person_sources(self) -> list[Source]:
        """The sources with the domain's own mapping of identity fields."""
        return [replace(s, field_map=preset.IDENTITY_COLUMNS.get(s.root_table_name, s.field_map)) for s in self.sources]

    def person_records(self) -> DataFrame:
        """Current records of every source by the domain's own mapping."""
        return all_source_records(self.views, self.person_sources)

    def source_records(self, source_id: int) -> DataFrame:
        return source_records(self.views, self.source(source_id))

    @property
    def links(self) -> DataFrame:
        return self.tables["patient_link"]

    @property
    def master(self) -> DataFrame:
        return self.tables["patient_master"]


def open_domain(spark: SparkSession, tables_dir: str, **overrides: DataFrame) -> Domain:
    return Domain(spark, TableSet(spark, tables_dir, overrides))

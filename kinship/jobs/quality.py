"""Quality jobs over landed extracts and the source registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinship.domains.patient import DECLARED_LENGTHS, EXTRACT_TABLES, PERSON_SOURCES, catalog
from kinship.jobs.context import open_domain
from kinship.operators import quality
from kinship.session import materialize, scratch_path
from kinship.sources.catalog import TableSet


def land_extracts(tables: TableSet, out_dir: str) -> tuple[DataFrame, TableSet]:
    """Split each landed extract into clean and rejected rows.

    Whole rejected rows go to ``out_dir/rejected/<table>`` and the others to
    ``out_dir/clean/<table>``; together they are the input.  Returns the
    values at fault, saved under ``out_dir/quarantine``, and the tables with
    the clean rows in place of what landed, for the current views to read.
    """
    violations = None
    clean = {}
    for table, limits in DECLARED_LENGTHS.items():
        df = tables[table]
        rejected = materialize(quality.rejected_rows(df, limits), f"{out_dir}/rejected/{table}")
        v = quality.length_violations(rejected, table, limits)
        violations = v if violations is None else violations.unionByName(v)
        clean[table] = materialize(quality.clean_rows(df, limits), f"{out_dir}/clean/{table}")
    return materialize(violations, f"{out_dir}/quarantine"), tables.with_tables(**clean)


def extract_landing_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values longer than their declared column length.  Rejected rows are saved
    apart, and the current views are renewed from the clean rows alone."""
    out_dir = scratch_path(spark, "landing")
    quarantined, landed = land_extracts(TableSet(spark, tables_dir), out_dir)
    views = catalog(landed)
    for name, view in views.defs.items():
        if view.table in DECLARED_LENGTHS:
            materialize(views[name], f"{out_dir}/views/{name}")
    return quarantined


def source_config_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems in the source registry: missing settings, unknown tables or
    columns, and enabled sources sharing a priority."""
    return open_domain(spark, tables_dir).registry_problems()


def extract_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract table: repeated rows, null keys, multi-version keys and
    stale versions that the current view picks."""
    tables = TableSet(spark, tables_dir)
    frames = [quality.version_churn(tables[t], t) for t in EXTRACT_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def extract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls and exact distinct values per column of the two person sources."""
    tables = TableSet(spark, tables_dir)
    frames = [quality.column_profile(tables[t], t) for t in PERSON_SOURCES]
    return frames[0].unionByName(frames[1])

"""Current views of the landed extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinship.operators.snapshot import current_extract, current_feed
from kinship.sources.catalog import TableSet


def current_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extracted version of each patient record."""
    return current_extract(TableSet(spark, tables_dir)["patient"])


def current_appointment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extracted version of each appointment."""
    return current_extract(TableSet(spark, tables_dir)["appointment"])


def current_assessment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extracted version of each assessment."""
    return current_extract(TableSet(spark, tables_dir)["assessment"])


def current_assessment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extracted version of each assessment type."""
    return current_extract(TableSet(spark, tables_dir)["assessment_type"])


def current_private_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest row per client of the append-only private client feed."""
    return current_feed(TableSet(spark, tables_dir)["private_client"], "client_id", "lmd")

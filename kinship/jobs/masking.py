"""Masked reads of golden records and extracts for readers without bypass roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinship.domains.patient import MASTER_TAGS, PATIENT_EXTRACT_TAGS
from kinship.operators.masking import mask_table
from kinship.operators.snapshot import current_extract
from kinship.sources.catalog import TableSet

# A reader role that holds no bypass role: what an analyst sees.
ANALYST_ROLE = "ANALYST"


def masked_master_read(spark: SparkSession, tables_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    """Golden records as ``role`` sees them, personal columns masked by tag."""
    return mask_table(TableSet(spark, tables_dir)["patient_master"], MASTER_TAGS, role)


def masked_patient_extract(spark: SparkSession, tables_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    """Current patient extract shared with an analyst, identifying columns masked."""
    current = current_extract(TableSet(spark, tables_dir)["patient"])
    return mask_table(current, PATIENT_EXTRACT_TAGS, role)


def mask_string_initial(spark: SparkSession, tables_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    """Master names read with the initial-letter mask."""
    master = TableSet(spark, tables_dir)["patient_master"].select("id", "first_name", "last_name")
    return mask_table(master, {"first_name": "DEFAULT_INITIAL", "last_name": "DEFAULT_INITIAL"}, role)


def mask_number_zero(spark: SparkSession, tables_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    """Master identifiers read with the zero mask."""
    master = TableSet(spark, tables_dir)["patient_master"].select("id", "nhs_number")
    return mask_table(master, {"nhs_number": "DEFAULT_NHSNUMBER"}, role)


def mask_timestamp(spark: SparkSession, tables_dir: str, role: str = ANALYST_ROLE) -> DataFrame:
    """Link timestamps read as a tagged timestamp column."""
    links = TableSet(spark, tables_dir)["patient_link"].select("id", "last_modified_ts")
    return mask_table(links, {"last_modified_ts": "DEFAULT"}, role)

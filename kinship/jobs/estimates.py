"""Estimates and clusters for capacity, skew and stewardship dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import open_domain
from kinship.operators import estimates
from kinship.operators.clusters import duplicate_clusters


def approx_distinct_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct identifiers and emails per source and overall."""
    return estimates.distinct_identities(open_domain(spark, tables_dir).records())


def approx_hot_match_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier and email values shared by unusually many records."""
    recs = open_domain(spark, tables_dir).records()
    return estimates.hot_keys(recs, {"nhs": F.col("nhs_number").cast("string"), "email": F.col("email_address")})


def approx_appointment_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clinician, approximate quantiles of days from scheduled to actual date."""
    appts = open_domain(spark, tables_dir).views["current_appointment"]
    delays = (appts.where(F.col("clinician_name").isNotNull() & F.col("scheduled_date").isNotNull()
                          & F.col("actual_date").isNotNull())
              .select("clinician_name", F.datediff("actual_date", "scheduled_date").alias("delay")))
    return estimates.delay_quantiles(delays, "clinician_name", "delay")


def duplicate_master_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters that probably describe one person, grouped by chaining shared
    match keys and split links."""
    d = open_domain(spark, tables_dir)
    return duplicate_clusters(d.master, d.links, PATIENT_RULES)

"""Versions of golden records across saved runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinship.config import IDENTITY_FIELDS


def identity_versions(saved: DataFrame) -> DataFrame:
    """One row per (patient_id, version): a run whose identity fields differ
    from the run before begins a version.

    ``saved`` has a row per run and master; of repeated rows the highest id
    counts, and rows without a run or a master are left out.  ``changed_fields``
    lists what differs from the version before, null for the first.
    """
    once = Window.partitionBy("run_ts", "patient_id").orderBy(F.desc("id"))
    runs = Window.partitionBy("patient_id").orderBy("run_ts")
    rows = (saved.where(F.col("run_ts").isNotNull() & F.col("patient_id").isNotNull())
            .withColumn("place", F.row_number().over(once)).where("place = 1"))
    changed = F.concat_ws(",", *(F.when(~F.col(f).eqNullSafe(F.lag(f).over(runs)), F.lit(f)) for f in IDENTITY_FIELDS))
    versions = (rows.withColumn("changed_fields", F.when(F.row_number().over(runs) > 1, changed))
                .where(F.col("changed_fields").isNull() | (F.col("changed_fields") != "")))
    return versions.select("patient_id", F.row_number().over(runs).alias("version"), "run_ts",
                           F.lead("run_ts").over(runs).alias("next_run_ts"), "changed_fields", *IDENTITY_FIELDS,
                           "last_modified_ts", "last_modified_by")


def identity_as_of(wanted: DataFrame, saved: DataFrame) -> DataFrame:
    """``wanted`` (patient_id, day) with ``run_ts`` and the identity fields that the
    latest run on or before the day saved; null where none did.

    Days are reduced to distinct ones first, so a golden record has at most one row
    per calendar day here, however much happened to it."""
    once = (saved.where(F.col("run_ts").isNotNull() & F.col("patient_id").isNotNull())
            .groupBy("patient_id", "run_ts").agg(F.max(F.struct("id", *IDENTITY_FIELDS)).alias("row"))
            .select("patient_id", F.to_date("run_ts").alias("day"), F.struct("run_ts", *[f"row.{f}" for f in IDENTITY_FIELDS]).alias("known")))
    days = wanted.select("patient_id", "day").distinct().withColumn("known", F.lit(None).cast(once.schema["known"].dataType))
    # On one day, runs come before the question, the latest of them last.
    order = [F.col("day"), F.col("known").isNull(), F.col("known.run_ts")]
    so_far = Window.partitionBy("patient_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (once.unionByName(days).withColumn("found", F.last("known", ignorenulls=True).over(so_far))
             .where(F.col("known").isNull()).select("patient_id", "day", "found"))
    return wanted.join(found, ["patient_id", "day"], "left").select(*wanted.columns, "found.run_ts", *[f"found.{f}" for f in IDENTITY_FIELDS])

"""Care activity by golden record instead of by source ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.operators.canonical import uid_text

COLUMNS = ("patient_id", "kind", "item_id", "activity_date", "detail")


def linked_masters(links: DataFrame, master: DataFrame) -> DataFrame:
    """Distinct (source_id, uid, patient_id) of links to existing masters."""
    assigned = links.where(F.col("uid").isNotNull()).select("source_id", "uid", "patient_id").distinct()
    return assigned.join(master, assigned["patient_id"] == master["id"], "left_semi")


def care_activity(appointments: DataFrame, assessments: DataFrame, types: DataFrame, clients: DataFrame,
                  owners: DataFrame, patient_source: int, client_source: int) -> DataFrame:
    """One row per golden record and item: appointments, assessments and
    private clients.  An item of several masters is listed under each, an item
    of none once with a NULL ``patient_id``.

    The inputs hold one row per key; ``owners`` are the ``linked_masters``.
    Items are the left side of every join, which may be split, so a patient
    with a large share of all appointments does not hold up one task.
    """
    date = F.coalesce("actual_date", "scheduled_date").cast("date").alias("activity_date")
    visits = appointments.where(F.col("id").isNotNull()).select(
        F.lit(patient_source).alias("source"), uid_text(F.col("patient_id")).alias("key"),
        F.lit("appointment").alias("kind"), F.col("id").alias("item_id"), date, F.col("clinician_name").alias("detail"))
    names = types.select(F.col("id").alias("_type"), F.col("assessment_type").alias("detail"))
    visit_owner = appointments.select(F.col("id").alias("_visit"), uid_text(F.col("patient_id")).alias("key"))
    assessed = (assessments.where(F.col("id").isNotNull())
                .join(visit_owner, F.col("appointment_id") == F.col("_visit"), "left")
                .join(names, F.col("assessment_type_id") == F.col("_type"), "left")
                .select(F.lit(patient_source).alias("source"), "key", F.lit("assessment").alias("kind"),
                        F.col("id").alias("item_id"), date, "detail"))
    private = clients.select(F.lit(client_source).alias("source"), uid_text(F.col("client_id")).alias("key"),
                             F.lit("client").alias("kind"), F.col("client_id").alias("item_id"),
                             F.col("lmd").cast("date").alias("activity_date"), F.col("site_code").alias("detail"))
    items = visits.unionByName(assessed).unionByName(private)
    return items.join(owners, (F.col("source") == F.col("source_id")) & (F.col("key") == F.col("uid")),
                      "left").select(*COLUMNS)

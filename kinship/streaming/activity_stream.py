"""Per-patient appointment activity kept current as appointments land.

The stream keeps the current version of each appointment (see
``current_view``); activity is counted from those when it is read, so a later
version replaces an earlier one and counts can fall.  A patient with very many
appointments is summed up in parts like any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinship.streaming.current_view import read_current_view, start_current_view

COLUMNS = ("id", "patient_id", "actual_date", "cancelled")


def start_activity_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Run the appointment stream over everything available and wait."""
    order = ["extract_ts", "last_modified"]
    return start_current_view(stream.select(*order, *COLUMNS), "id", order, out_dir, checkpoint, drop=tuple(order))


def patient_activity(appointments: DataFrame) -> DataFrame:
    """Appointments, attendance and dates per patient, from current appointments."""
    cancelled = F.coalesce("cancelled", F.lit(False))
    return (appointments.where(F.col("id").isNotNull() & F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.count_if(F.col("actual_date").isNotNull() & ~cancelled).alias("attended"),
        F.count_if(cancelled).alias("cancelled"),
        F.min("actual_date").alias("first_actual_date"), F.max("actual_date").alias("last_actual_date")))


def read_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    """Activity over the batches written so far."""
    return patient_activity(read_current_view(spark, out_dir, "id"))

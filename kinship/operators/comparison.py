"""Comparing two groupings of the same records into golden records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_groupings(old: DataFrame, new: DataFrame) -> DataFrame:
    """What became of each old golden record, given two crosswalks with
    (source_id, uid, patient_id).

    ``outcome`` is ``same`` (its records form one new golden record alone),
    ``split`` (several, of its records alone), ``merged`` (one, with all records of
    other old ones), ``regrouped`` (anything else) or ``missing`` (no record has a new one).
    New golden records without an old one come as ``new``, with a null ``patient_id``.
    """
    assigned = lambda links, name: links.where(F.col("patient_id").isNotNull() & F.col("uid").isNotNull()).select(
        "source_id", "uid", F.col("patient_id").alias(name)).distinct()
    shared = (assigned(old, "patient_id").join(assigned(new, "rebuilt_id"), ["source_id", "uid"], "full")
              .groupBy("patient_id", "rebuilt_id").agg(F.count(F.lit(1)).alias("records")))
    both = shared.where("patient_id IS NOT NULL AND rebuilt_id IS NOT NULL")
    per_old = both.groupBy("patient_id").agg(F.count(F.lit(1)).alias("parts"))
    per_new = both.join(per_old, "patient_id").groupBy("rebuilt_id").agg(F.count(F.lit(1)).alias("joined"), F.max("parts").alias("most_parts"))
    known = shared.where("patient_id IS NOT NULL").join(per_new, "rebuilt_id", "left").groupBy("patient_id").agg(
        F.min("rebuilt_id").alias("rebuilt_id"), F.count("rebuilt_id").alias("rebuilt_masters"), F.sum("records").alias("records"),
        F.max("joined").alias("joined"), F.max("most_parts").alias("most_parts"))
    outcome = (F.when(F.col("rebuilt_masters") == 0, "missing").when((F.col("rebuilt_masters") == 1) & (F.col("joined") == 1), "same")
               .when(F.col("joined") == 1, "split").when(F.col("most_parts") == 1, "merged").otherwise("regrouped"))
    fresh = shared.where("patient_id IS NULL").join(per_new, "rebuilt_id", "left_anti").select(
        "patient_id", "rebuilt_id", F.lit(1).cast("long").alias("rebuilt_masters"), "records", F.lit("new").alias("outcome"))
    return known.select("patient_id", "rebuilt_id", "rebuilt_masters", "records", outcome.alias("outcome")).unionByName(fresh)

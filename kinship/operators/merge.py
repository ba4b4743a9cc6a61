"""Merging golden records that carry the same identifier.

A group's lowest id survives.  Groups are reduced to one row each by grouped
maxima, so an identifier held by very many masters costs one row per map task.
No master is deleted: merged ones stay and name their survivor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_duplicates(master: DataFrame, key: str, fields: tuple[str, ...], placeholders: tuple = ()) -> DataFrame:
    """Masters with ``surviving_id`` and, on survivors, the best values of their group.

    A survivor takes each field's newest non-null value and the newest time;
    nulls are the oldest time and the lowest id wins ties.  A NULL key or a
    placeholder groups nothing.  Merging the result again changes nothing.
    """
    ts = "last_modified_ts"
    groups = (master.where(F.col(key).isNotNull() & ~F.col(key).isin(*placeholders))
              .groupBy(F.col(key).alias("_key"))
              .agg(F.min("id").alias("_survivor"), F.count(F.lit(1)).alias("_size"), F.max(ts).alias(f"_g_{ts}"),
                   *[F.max(F.when(F.col(f).isNotNull(), F.struct(ts, -F.col("id"), F.col(f).alias("value"))))["value"]
                     .alias(f"_g_{f}") for f in fields])
              .where(F.col("_size") > 1))
    joined = master.join(groups, F.col(key) == F.col("_key"), "left")
    survives = F.coalesce(F.col("id") == F.col("_survivor"), F.lit(False))
    taken = {*fields, ts}
    return joined.select(
        *[F.when(survives, F.col(f"_g_{c}")).otherwise(F.col(c)).alias(c) if c in taken else F.col(c)
          for c in master.columns],
        F.coalesce("_survivor", "id").alias("surviving_id"))


def move_links(links: DataFrame, merged: DataFrame) -> DataFrame:
    """Links of merged masters pointed at their survivors; others as they are."""
    moves = merged.where(F.col("id") != F.col("surviving_id")).select(F.col("id").alias("_from"), "surviving_id")
    moved = links.join(moves, F.col("patient_id") == F.col("_from"), "left")
    return moved.select(*[F.coalesce("surviving_id", "patient_id").alias(c) if c == "patient_id" else F.col(c)
                          for c in links.columns])

"""Taking links back and restoring golden records from the records that remain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.session import cut_lineage


@dataclass(frozen=True)
class Withdrawal:
    links: DataFrame    # all links but the withdrawn
    master: DataFrame   # remaining masters, with ``restored`` and their number of ``links``
    origins: DataFrame  # (id, field, link_id): the link each restored value came from


def withdraw_links(master: DataFrame, links: DataFrame, withdrawn: DataFrame, versions: DataFrame,
                   source_id: int) -> Withdrawal:
    """Take the links with the ids in ``withdrawn`` back.

    A master that loses its last link is removed.  One that keeps others gets, per
    identity field, the newest non-null value among the record versions behind its
    remaining links of ``source_id``; ``versions`` has every version as (uid,
    last_modified_ts, identity fields).  All others stay as they are."""
    fields = [c for c in versions.columns if c not in ("uid", "last_modified_ts")]
    remaining = cut_lineage(links.join(withdrawn.select("id").distinct(), "id", "left_anti").select(*links.columns), "remaining-links")
    lost = links.join(withdrawn.select("id").distinct(), "id", "left_semi").where(F.col("patient_id").isNotNull()).select(
        "patient_id").distinct()
    counts = remaining.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("links"))
    affected = cut_lineage(lost.join(counts, "patient_id", "left").select(F.col("patient_id").alias("id"), "links"), "affected-masters")

    behind = (remaining.where((F.col("source_id") == source_id) & F.col("uid").isNotNull())
              .join(affected.where(F.col("links") > 0).select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
              .select(F.col("patient_id").alias("id"), F.col("id").alias("link_id"), "uid"))
    newest = [F.max(F.when(F.col(f).isNotNull(), F.struct("last_modified_ts", F.col(f).alias("value"), "link_id"))).alias(f) for f in fields]
    found = cut_lineage(behind.join(versions, "uid").groupBy("id").agg(*newest, F.max("last_modified_ts").alias("last_modified_ts")),
                        "restored-masters")

    restored = affected.where(F.col("links") > 0).select("id", F.lit(True).alias("restored")).join(found, "id", "left").select(
        "id", "restored", *[F.col(f"{f}.value").alias(f"_{f}") for f in fields], F.col("last_modified_ts").alias("_last_modified_ts"))
    left = (master.join(affected.where(F.col("links").isNull()), "id", "left_anti").join(restored, "id", "left")
            .join(counts.withColumnRenamed("patient_id", "id"), "id", "left"))
    values = {c: F.when(F.col("restored"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in (*fields, "last_modified_ts")}
    kept = left.select(*[values.get(c, F.col(c)) for c in master.columns], F.coalesce("restored", F.lit(False)).alias("restored"),
                       F.coalesce("links", F.lit(0)).cast("bigint").alias("links"))
    origins = found.select("id", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}.link_id").alias("link_id"))
                                                     for f in fields])).alias("o")).select("id", "o.*").where("link_id IS NOT NULL")
    return Withdrawal(remaining, kept, origins)

"""Sketch-based estimates for dashboards: distinct counts, hot keys, quantiles.

* Distinct identities use HyperLogLog sketches (``hll_sketch_agg``), built per
  source and merged for the total (``hll_union_agg``): the total never
  rescans the records, and sketches of separate runs can be merged later.
* Hot match keys are an exact grouped count with a threshold between the
  must-report and must-not-report fractions; partial aggregation keeps a hot
  key (a placeholder email) to one row per map task in the shuffle.
* Quantiles use Spark's Greenwald-Khanna ``percentile_approx`` per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14


def distinct_identities(records: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per source and for all sources together (source_id NULL): estimated
    distinct identifiers and emails."""
    per_source = records.groupBy("source_id").agg(
        F.hll_sketch_agg(F.col("nhs_number"), lg_k).alias("_nhs"),
        F.hll_sketch_agg(F.col("email_address"), lg_k).alias("_email"))
    both = per_source.agg(F.hll_union_agg("_nhs", True).alias("_nhs"), F.hll_union_agg("_email", True).alias("_email")) \
        .select(F.lit(None).cast("bigint").alias("source_id"), "_nhs", "_email")
    out = per_source.select(F.col("source_id").cast("bigint"), "_nhs", "_email").unionByName(both)
    return out.select("source_id", F.hll_sketch_estimate("_nhs").cast("double").alias("est_identifiers"),
                      F.hll_sketch_estimate("_email").cast("double").alias("est_emails"))


def hot_keys(records: DataFrame, keys: dict[str, object], fraction: float = 0.00375) -> DataFrame:
    """Key values held by at least ``fraction`` of all records.

    ``keys`` maps a key kind to a string Column.  The record count is a
    scalar subquery, so the plan stays one lazy DataFrame.
    """
    n = records.select(F.count(F.lit(1))).scalar()
    stacked = None
    for kind, col in keys.items():
        part = records.select(F.lit(kind).alias("key_kind"), col.alias("key_value")).where(F.col("key_value").isNotNull())
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("key_kind", "key_value").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(fraction) * n)


def delay_quantiles(df: DataFrame, group: str, value: str, quantiles=(0.5, 0.9, 0.99),
                    accuracy: int = 10000) -> DataFrame:
    """Per group: count and approximate quantiles of ``value``."""
    q = F.percentile_approx(F.col(value), list(quantiles), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("appointments"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}_days" for x in quantiles]
    return out.select(group, F.col("appointments").cast("bigint"),
                      *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])

"""Crosswalk upkeep for one source as its rows arrive.

State: per uid the newest source time seen (a streaming ``max`` in the state
store, update mode).  Each batch writes the uids whose time rose.  The link
table is the prior crosswalk with those times applied and a link added per
unseen uid.

Ids of added links are derived from the source key, ``base + 1 +
zigzag(key)``, where ``base`` is the largest prior link id: distinct, above
every prior id, stable as more rows arrive, and independent of batching,
arrival order and replays.  This needs an integral source key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinship.operators.links import LINK_COLUMNS, LINK_REFRESH_AUTHOR
from kinship.streaming.sinks import batch_writer, read_batches, run_available


def zigzag(key: Column) -> Column:
    """Map a signed 64-bit key one-to-one onto non-negative numbers."""
    k = key.cast("bigint")
    return F.shiftleft(k, 1).bitwiseXOR(F.shiftright(k, 63))


def start_link_stream(stream: DataFrame, key: str, ts: str, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Run the per-uid newest-time stream over everything available and wait."""
    agg = (stream.where(F.col(key).isNotNull())
           .groupBy(F.col(key).cast("bigint").alias("key")).agg(F.max(ts).alias("ts")))
    builder = agg.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir))
    return run_available(builder, checkpoint)


def apply_link_updates(prior: DataFrame, updates: DataFrame, source_id: int,
                       author: str = LINK_REFRESH_AUTHOR) -> DataFrame:
    """Prior links with the stream's newest times applied, plus new links."""
    per_uid = (updates.groupBy("key").agg(F.max("ts").alias("_ts"))
               .select("key", F.col("key").cast("string").alias("uid"), "_ts"))
    prior = prior.select(*LINK_COLUMNS)
    base = prior.select(F.coalesce(F.max("id"), F.lit(0)).cast("bigint")).scalar()
    src = prior.where(F.col("source_id") == F.lit(source_id))
    others = prior.where(~F.coalesce(F.col("source_id") == F.lit(source_id), F.lit(False)))
    j = src.join(per_uid.select("uid", "_ts"), "uid", "left")
    newer = F.coalesce(F.col("_ts") > F.col("last_modified_ts"), F.lit(False))
    touched = j.select("id", "patient_id", "source_id", "uid",
                       F.when(newer, F.col("_ts")).otherwise(F.col("last_modified_ts")).alias("last_modified_ts"),
                       F.when(newer, F.lit(author)).otherwise(F.col("last_modified_by")).alias("last_modified_by"))
    fresh = per_uid.join(src.select("uid").where(F.col("uid").isNotNull()), "uid", "left_anti").select(
        (base + 1 + zigzag(F.col("key"))).alias("id"), F.lit(None).cast("bigint").alias("patient_id"),
        F.lit(source_id).cast("bigint").alias("source_id"), "uid", F.col("_ts").alias("last_modified_ts"),
        F.lit(author).alias("last_modified_by"))
    return others.unionByName(touched).unionByName(fresh)


def read_link_updates(spark, out_dir: str) -> DataFrame:
    return read_batches(spark, out_dir, "key bigint, ts timestamp_ntz")

"""Exactly-once table updates from micro-batches.

Each micro-batch writes its changes to ``<table>/batch_id=<n>`` with
overwrite.  A replayed batch (after a failure or restart) has the same id and
the same input, so it rewrites the same folder: the table never holds a
batch twice.  Readers fold the batches (latest batch per key, or a sum of
deltas).  Streaming state lives in the query's checkpoint folder, so a
restarted query resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinship.session import complete_tables

BATCH_COL = "batch_id"


def batch_writer(table_dir: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each batch under its own id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch, batch_id) if prepare else batch
        out.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}")

    return write


def read_batches(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """All batches whose write has finished, with their ``batch_id``.  With a
    ``schema``, a table without any is empty."""
    batches = complete_tables(spark, f"{table_dir}/{BATCH_COL}=*")
    if not batches and schema is not None:
        return spark.createDataFrame([], f"{schema}, {BATCH_COL} int")
    return spark.read.option("basePath", table_dir).parquet(*batches or [table_dir])


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """The row from the newest batch per key (null keys form one group)."""
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH_COL).desc())
    return batches.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COL)


def run_available(query_builder, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a stream over everything available now and wait for it to finish."""
    writer = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    return q

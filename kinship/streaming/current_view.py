"""A current view maintained as extract files land.

State: one row per key, the best version seen so far, in Spark's state store
(a streaming ``max`` over a struct led by the ordering columns; structs
compare field by field with NULL lowest, exactly the current-view order).
The aggregation runs in update mode, so each batch emits only the keys whose
best version changed, and the sink writes just those.  The result is the
same whatever the batch boundaries, arrival order, replays or restarts,
because ``max`` is commutative, associative and idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinship.streaming.sinks import batch_writer, latest_per_key, read_batches, run_available


def best_version_updates(stream: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """Streaming aggregate: the best version per key as a struct ``_best``."""
    rest = [c for c in stream.columns if c not in order_cols]
    return stream.groupBy(key).agg(F.max(F.struct(*order_cols, *rest)).alias("_best"))


def start_current_view(stream: DataFrame, key: str, order_cols: list[str], out_dir: str,
                       checkpoint: str, drop: tuple[str, ...] = ()) -> StreamingQuery:
    """Run the current-view stream over everything available and wait."""
    cols = [c for c in stream.columns if c not in drop]

    def prepare(batch: DataFrame, _batch_id: int) -> DataFrame:
        return batch.select(*[F.col(f"_best.{c}").alias(c) for c in cols])

    agg = best_version_updates(stream, key, order_cols)
    builder = agg.writeStream.outputMode("update").foreachBatch(batch_writer(out_dir, prepare))
    return run_available(builder, checkpoint)


def read_current_view(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """The current view folded from the written batches."""
    return latest_per_key(read_batches(spark, out_dir), [key])

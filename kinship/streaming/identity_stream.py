"""Links and golden records kept current as records land.

The stream's state holds the newest version of every source record (a streaming
``max``, one row per record), and a micro-batch gets only the records that rows
landed for.  It resolves those, and the records that still wait for a golden
record, and writes the links and golden records that changed.  So what a batch
ranks, stages and writes follows its own rows, however many have landed before.

A batch writes to ``state/batch_id=<n>`` and reads only the batches before it, so a
replay after a failure gives the same tables.  Every ``WHOLE_EVERY`` batches the
tables are written whole, which bounds how many changes a reader puts together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinship.config import Source
from kinship.operators.canonical import uid_text
from kinship.operators.layers import LayeredTable
from kinship.operators.matching import MatchRule
from kinship.plans.delivery_run import DeliveryState, resolve_delivered, root_table
from kinship.session import complete_tables, materialize, path_exists, remove_own_scratch, scratch_path
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from kinship.streaming.landing import TABLE_COL
from kinship.streaming.sinks import BATCH_COL, latest_per_key, run_available

WHOLE_EVERY = 20  # batches; at least two
_LINKS, _MASTER, _WAITING = "links", "master", "waiting"


def newest_records(streams: Mapping[str, DataFrame], sources: Sequence[Source],
                   views: Mapping[str, ViewDef]) -> DataFrame:
    """(extract, key, newest): per source record that rows landed for, its newest
    version so far.  Versions are ordered by load time and business time, or by the
    source's own time in a feed without load times; nulls are lowest."""
    parts = []
    for table, stream in streams.items():
        view = next((v for v in views.values() if v.table == table and v.versioned), None)
        if view:
            key, loaded, changed = F.col(view.key), F.col(view.load_ts), F.col(view.business_ts)
        else:
            source, = [s for s in sources if root_table(s, views) == table]
            key, loaded, changed = F.expr(source.uid_field), F.lit(None), F.expr(source.last_modified_ts_field)
        rows = [(F.struct("*") if other == table else F.lit(None).cast(s.schema)).alias(other) for other, s in streams.items()]
        parts.append(stream.select(F.lit(table).alias(TABLE_COL), uid_text(key).alias("key"), F.struct(
            loaded.cast("timestamp_ntz").alias("loaded"), changed.cast("timestamp_ntz").alias("changed"), *rows).alias("version")))
    landed = reduce(DataFrame.unionByName, parts)
    return landed.where(F.col("key").isNotNull()).groupBy(TABLE_COL, "key").agg(F.max("version").alias("newest"))


def _complete(spark: SparkSession, out_dir: str, below: int | None = None) -> list[tuple[int, str]]:
    paths = [p.rpartition("/")[0] for p in complete_tables(spark, f"{out_dir}/state/{BATCH_COL}=*/complete")]
    found = sorted((int(p.rpartition("=")[2]), p) for p in paths)
    return [(n, p) for n, p in found if below is None or n < below]


def _saved(spark: SparkSession, batches: list[tuple[int, str]], table: str, initial: DataFrame) -> DataFrame:
    """A table after ``batches``: the last whole one with the changes since."""
    base, changes = initial, []
    for n, path in batches:
        if path_exists(spark, f"{path}/whole/{table}"):
            base, changes = spark.read.parquet(f"{path}/whole/{table}"), []
        else:
            changes.append(spark.read.parquet(f"{path}/{table}").withColumn(BATCH_COL, F.lit(n)))
    if not changes:
        return base
    newest = latest_per_key(reduce(DataFrame.unionByName, changes), ["id"])
    return LayeredTable(base, (newest.select(*base.columns),)).table()


def start_identity_stream(streams: Mapping[str, DataFrame], sources: Sequence[Source], views: Mapping[str, ViewDef],
                          rules: tuple[MatchRule, ...], links: DataFrame, master: DataFrame, out_dir: str,
                          checkpoint: str, whole_every: int = WHOLE_EVERY) -> StreamingQuery:
    """Resolve everything that has landed in ``streams`` (the root tables of
    ``sources`` by name), going on from ``links`` and ``master`` at first.  Records of
    a source that is not enabled get links only; switching it on takes a new stream."""
    spark = links.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times, and its state must be updated once.
        landed = scratch_path(spark, "landed-records")
        rows = materialize(batch, landed, mode="errorifexists")
        due = {r[TABLE_COL] for r in rows.select(TABLE_COL).distinct().collect()}  # one row per extract
        earlier = _complete(spark, out_dir, batch_id)
        is_done = len(_complete(spark, out_dir, batch_id + 1)) > len(earlier)
        if due and not is_done:
            tables = {t: rows.where(F.col(TABLE_COL) == t).select(f"newest.{t}.*") for t in due}
            waited = [path for _, path in earlier if path_exists(spark, f"{path}/{_WAITING}")]
            before = DeliveryState(_saved(spark, earlier, _LINKS, links), _saved(spark, earlier, _MASTER, master),
                                   waiting=spark.read.parquet(f"{waited[-1]}/{_WAITING}") if waited else None)
            new_links, new_master, waiting = resolve_delivered(
                ViewCatalog(TableSet(spark, landed, tables), dict(views)),
                [s for s in sources if root_table(s, views) in due], sources, rules, before)
            out = f"{out_dir}/state/{BATCH_COL}={batch_id}"
            is_whole = [path_exists(spark, f"{path}/whole") for _, path in earlier[1 - whole_every:]]
            for name, table in ((_LINKS, new_links), (_MASTER, new_master)):
                changes = table.changes()
                materialize(table.base.limit(0) if changes is None else changes, f"{out}/{name}")
                if len(is_whole) == whole_every - 1 and not any(is_whole):
                    materialize(table.table(), f"{out}/whole/{name}")
            if waiting is not None:
                materialize(waiting, f"{out}/{_WAITING}")
            spark.range(1).write.mode("overwrite").parquet(f"{out}/complete")
        remove_own_scratch(spark, [landed])

    stream = newest_records(streams, sources, views)
    return run_available(stream.writeStream.outputMode("update").foreachBatch(run_batch), checkpoint)


def read_identities(spark: SparkSession, out_dir: str, links: DataFrame,
                    master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links and golden records after the newest complete batch; the given ones,
    which the stream began with, before the first."""
    batches = _complete(spark, out_dir)
    return _saved(spark, batches, _LINKS, links), _saved(spark, batches, _MASTER, master)

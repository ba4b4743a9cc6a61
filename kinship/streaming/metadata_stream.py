"""Metadata on golden records, kept current while any extract lands.

Links and master stay as they are.  A batch recomputes only the source records
whose rows, or whose appointments and assessments, it changed; the others keep
their row in the table that the last completed batch wrote.  A replayed batch
rewrites its own folder from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinship.config import Edge, MetadataConfig, Source
from kinship.operators.metadata import metadata_apply
from kinship.plans.metadata_refresh import metadata_refresh, per_source_rows, stored_rollups
from kinship.session import complete_tables, materialize
from kinship.sources.catalog import ViewCatalog
from kinship.streaming.landing import Landing, one_stream
from kinship.streaming.sinks import BATCH_COL, run_available


def _completed(spark: SparkSession, out_dir: str) -> list[int]:
    return sorted(int(path.rpartition("=")[2]) for path in complete_tables(spark, f"{out_dir}/metadata/{BATCH_COL}=*"))


def start_metadata_stream(views: ViewCatalog, master: DataFrame, links: DataFrame, streams: dict[str, DataFrame],
                          sources: list[Source], edges: list[Edge], config: MetadataConfig, out_dir: str,
                          checkpoint: str) -> StreamingQuery:
    """Keep the per-source metadata table under ``out_dir`` current from ``streams`` (by table name)."""
    spark = master.sparkSession
    landing = Landing(spark, out_dir, views.defs)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [b for b in _completed(spark, out_dir) if b < batch_id]
        tables, new = landing.take(batch, batch_id, earlier[-1] if earlier else None)
        now = ViewCatalog(views.tables.with_tables(**tables), views.defs)
        if earlier:
            previous = spark.read.parquet(f"{out_dir}/metadata/{BATCH_COL}={earlier[-1]}")
            rows = metadata_refresh(previous, master, links, now, sources, edges, config, new)
        else:
            rows = per_source_rows(master, links, now, sources, edges, config)
        materialize(rows, f"{out_dir}/metadata/{BATCH_COL}={batch_id}")

    return run_available(one_stream(streams).writeStream.foreachBatch(run_batch), checkpoint)


def with_streamed_metadata(master: DataFrame, sources: list[Source], config: MetadataConfig, out_dir: str) -> DataFrame:
    """The master with the metadata of the newest completed batch."""
    spark = master.sparkSession
    batches = _completed(spark, out_dir)
    if not batches:
        return master
    rows = spark.read.parquet(f"{out_dir}/metadata/{BATCH_COL}={batches[-1]}")
    return metadata_apply(master, stored_rollups(rows, sources, config), sources, config.field_names())

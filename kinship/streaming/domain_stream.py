"""The daily run applied to all extracts as they land.

Each micro-batch takes in the rows that landed in any extract (see
``landing``) and runs the domain run, starting from the links and master that
the newest earlier batch saved (or the given ones for the first batch).  The
outputs go to ``state/batch_id=<n>``: a replayed batch reads the same inputs
and rewrites the same folder, so each batch's table update happens exactly
once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import Domain
from kinship.operators.master import conform_master
from kinship.plans.daily_run import run_domain
from kinship.streaming.landing import Landing, one_stream
from kinship.streaming.sinks import BATCH_COL, run_available


def _list_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a completed write under ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH_COL}=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "patient_master/_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def start_domain_stream(domain: Domain, streams: dict[str, DataFrame], out_dir: str, checkpoint: str,
                        stage_touched: bool = True, incremental_metadata: bool = True) -> StreamingQuery:
    """Run the daily run per landed batch of ``streams`` (by table name); other
    tables are read as they stand.  Batches stage every link whose time
    advanced, so a change is never skipped because another source raised the
    master time the watermark compares with.  After the first batch, metadata
    is refreshed from the batch's rows instead of rebuilt."""
    spark = domain.spark
    landing = Landing(spark, out_dir, domain.views.defs)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [b for b in _list_batches(spark, f"{out_dir}/state") if b < batch_id]
        tables, new = landing.take(batch, batch_id, earlier[-1] if earlier else None)
        previous_metadata = deltas = None
        if earlier:
            prev = f"{out_dir}/state/{BATCH_COL}={earlier[-1]}"
            master, links = spark.read.parquet(f"{prev}/patient_master"), spark.read.parquet(f"{prev}/patient_link")
            if incremental_metadata:
                previous_metadata, deltas = spark.read.parquet(f"{prev}/metadata_per_uid"), new
        else:
            master, links = conform_master(domain.master), domain.links
        d = Domain(spark, domain.tables.with_tables(**tables))
        run_domain(d.views, d.sources, master, links, PATIENT_RULES, f"{out_dir}/state/{BATCH_COL}={batch_id}",
                   d.edges, d.metadata, stage_touched=stage_touched, previous_metadata=previous_metadata,
                   deltas=deltas)

    return run_available(one_stream(streams).writeStream.foreachBatch(run_batch), checkpoint)


def read_domain_state(spark: SparkSession, out_dir: str, table: str = "patient_master",
                      initial: DataFrame | None = None) -> DataFrame:
    """The table saved by the newest completed batch, or ``initial`` when no
    batch has completed yet."""
    batches = _list_batches(spark, f"{out_dir}/state")
    if not batches:
        if initial is None:
            raise FileNotFoundError(f"no completed batch under {out_dir}/state")
        return initial
    return spark.read.parquet(f"{out_dir}/state/{BATCH_COL}={batches[-1]}/{table}")

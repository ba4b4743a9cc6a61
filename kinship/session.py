"""Session helpers: building a session, finding the shared checkpoint folder,
cutting lineage and materialising intermediate tables.

On a cluster the checkpoint folder comes from ``spark.checkpoint.dir`` (a
shared file system path named by the cluster).  Only when it is unset does the
library fall back to a folder under the session's warehouse directory, which
is where a local session keeps its tables anyway.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "kinship", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings every job here expects.

    AQE is on so that joins pick broadcast or sort-merge at run time and skewed
    join partitions (such as a walk-in placeholder patient) are split.  The UI
    stays off: nothing here needs a web server.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session, then the context's
    checkpoint directory; falls back to ``<warehouse>/_checkpoints`` and
    registers it with the context only when neither is set.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    path = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return path


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write has finished, in name order."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run's tables."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/kinship/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as Parquet under the shared checkpoint
    folder and reading it back.

    One job computes the plan once (``Dataset.checkpoint`` computes it twice
    unless persisted), the result survives the loss of the executors that
    computed it, and the read-back carries file sizes, so AQE can choose
    broadcast joins from measured sizes.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    Used for tables a later run reads (links, master, metadata).  Writing to a
    fresh path and reading back also cuts lineage for the rest of the job.
    Pass ``mode="errorifexists"`` for a place that a user names.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_own_scratch(spark: SparkSession, paths: list[str]) -> None:
    """Delete scratch folders this run created under the checkpoint root.

    Only paths made by ``scratch_path`` in the same run may be passed; any
    other path is refused, so inputs and configured locations are never
    touched.
    """
    root = checkpoint_root(spark).rstrip("/") + "/kinship/"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        if not p.startswith(root):
            raise ValueError(f"not a scratch folder of this run: {p}")
        path = jvm.org.apache.hadoop.fs.Path(p)
        path.getFileSystem(conf).delete(path, True)

"""Linking private clients to patients without the national identifier."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.domains.patient import PERSON_SOURCES
from kinship.jobs.context import open_domain
from kinship.jobs.state import kept_folder
from kinship.operators import linkage
from kinship.operators.canonical import source_records
from kinship.session import complete_tables, cut_lineage

_WEIGHTS = "field string, level int, for_true double, for_chance double"


def learned_weights(spark: SparkSession, pairs: DataFrame, folder: str, relearn: bool = False) -> linkage.Weights:
    """The newest weights saved in ``folder``; learned from ``pairs`` and saved
    there if there are none yet or ``relearn`` is set."""
    saved = complete_tables(spark, f"{folder}/weights-*")
    if not saved or relearn:
        saved = [f"{folder}/weights-{time.time_ns():020d}"]
        spark.createDataFrame(linkage.learn_weights(pairs).rows(), _WEIGHTS).coalesce(1).write.parquet(saved[0])
    return linkage.Weights.from_rows([tuple(r) for r in spark.read.schema(_WEIGHTS).parquet(saved[-1]).collect()])


def probabilistic_client_linkage(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                                 relearn: bool = False) -> DataFrame:
    """Each private client with the patient who is most probably the same
    person, by names, birth date, post code and email.

    The weights of the fields are learned on the first run and kept for later
    ones (in ``state_dir``, or else in one place per folder of tables)."""
    d = open_domain(spark, tables_dir)
    by_table = {s.root_table_name: s for s in d.person_sources}
    patients, clients = (linkage.comparable(source_records(d.views, by_table[t]), "uid") for t in PERSON_SOURCES)
    pairs = cut_lineage(linkage.compared_pairs(*linkage.without_placeholders(clients, patients)), "compared-pairs")
    weights = learned_weights(spark, pairs, kept_folder(spark, "linkage", "client-linkage", tables_dir, state_dir), relearn)
    return linkage.best_links(pairs, weights).select(
        F.col("left_id").cast("bigint").alias("client_id"), F.col("right_id").cast("bigint").alias("patient_id"), "probability")

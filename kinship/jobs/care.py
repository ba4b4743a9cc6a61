"""Jobs on care activity: episodes, and the identity known on the day."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import kinship.domains
from kinship.domains.patient import PATIENT_ROOT
from kinship.jobs.context import Domain, open_domain
from kinship.jobs.state import RunState
from kinship.operators.grouping import group_activities
from kinship.operators.history import identity_as_of
from kinship.operators.ids import assign_ids
from kinship.session import cut_lineage, materialize

EPISODE = Path(kinship.domains.__path__[0]) / "episode.json"


def _took_place(activities: DataFrame) -> DataFrame:
    return activities.where(F.col("id").isNotNull() & F.col("actual_date").isNotNull() & ~F.coalesce("cancelled", F.lit(False)))


def _masters_of_patients(d: Domain) -> DataFrame:
    """Distinct (uid, master) of the links of trust patients."""
    return d.links.where((F.col("source_id") == PATIENT_ROOT.id) & F.col("patient_id").isNotNull() & F.col("uid").isNotNull()).select(
        "uid", F.col("patient_id").alias("master")).distinct()


def appointment_identity_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each attended appointment with the golden record's identity as the latest
    run on or before that day had saved it."""
    d = open_domain(spark, tables_dir)
    attended = _took_place(d.views["current_appointment"]).select(
        F.col("id").alias("appointment_id"), F.col("patient_id").cast("string").alias("uid"), "actual_date")
    wanted = attended.join(_masters_of_patients(d), "uid", "left").select(
        "appointment_id", F.col("master").alias("patient_id"), "actual_date", F.col("actual_date").alias("day"))
    return identity_as_of(wanted, d.tables["patient_master_run"]).drop("day")


def episode_domain_resolution(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                              definition: str | Path = EPISODE) -> DataFrame:
    """Episodes of care: appointments and assessments of one golden record that the
    domain's matcher puts together.

    The domain's tables ``episode_master`` and ``episode_link`` (from activities to
    episodes) are saved for the next run; those of patients are only read."""
    domain = json.loads(Path(definition).read_text())
    names = (f"{domain['name']}_master", f"{domain['name']}_link")
    state, d = RunState(spark, state_dir, names), open_domain(spark, tables_dir)
    visits, tests = d.views["current_appointment"], d.views["current_assessment"]
    owner = visits.where(F.col("id").isNotNull()).select(F.col("id").alias("appointment_id"), F.col("patient_id").cast("string").alias("uid"))
    activity = lambda rows, kind: rows.select(F.lit(kind).alias("kind"), F.col("id").alias("activity_id"), "uid", F.col("actual_date").alias("day"))
    activities = activity(_took_place(visits).withColumn("uid", F.col("patient_id").cast("string")), "appointment").unionByName(
        activity(_took_place(tests).join(owner, "appointment_id"), "assessment"))
    masters = _masters_of_patients(d).join(d.master.select(F.col("id").alias("master")), "master", "left_semi")
    owned = cut_lineage(activities.join(masters, "uid").select(F.col("master").alias("subject"), "day", "kind", "activity_id"), "activities")

    grouped = cut_lineage(group_activities(owned, domain["matcher"]), "grouped-activities")
    count = lambda kind: F.count(F.when(F.col("kind") == kind, 1))
    episodes = grouped.groupBy(F.col("subject").alias("patient_id"), F.col("start").alias("start_date")).agg(
        F.max("day").alias("end_date"), count("appointment").alias("appointments"), count("assessment").alias("assessments"))
    master = materialize(assign_ids(episodes, ["patient_id", "start_date"]), f"{state.run}/{names[0]}")
    links = grouped.join(master.select(F.col("id").alias("episode_id"), F.col("patient_id").alias("subject"), F.col("start_date").alias("start")),
                         ["subject", "start"])
    materialize(links.select("episode_id", "kind", "activity_id"), f"{state.run}/{names[1]}")
    state.complete()
    return master.drop("id")

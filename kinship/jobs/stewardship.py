"""Jobs on the saved golden records: merging, retention, care data, dates of death."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.config import MetadataCalc, MetadataConfig, MetadataField
from kinship.domains.patient import IDENTITY_COLUMNS, PATIENT_ROOT
from kinship.jobs.context import open_domain
from kinship.jobs.state import LINKS, MASTER, RunState
from kinship.operators import care, merge, metadata, retention, withdrawal
from kinship.operators.snapshot import latest_snapshot
from kinship.session import cut_lineage, materialize, scratch_path

PATIENTS, CLIENTS = 1, 2

# Identifier given to people whose own is unknown.
PLACEHOLDER_IDENTIFIER = 9999999999
RETENTION_RUN_DATE = "2025-07-01"

DATE_OF_DEATH = MetadataConfig(
    fields=(MetadataField(1, "date_of_death", "MAX"),),
    calcs=(MetadataCalc(1, 1, PATIENTS, "root.date_of_death"),))


def merge_duplicate_masters(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge masters with the same national identifier into the lowest id and
    move their links; both tables are saved for the next run.  Returns every
    master with its survivor and number of links."""
    state = RunState(spark, state_dir)
    d = open_domain(spark, tables_dir, **state.latest())
    fields = ("first_name", "last_name", "dob", "post_code", "email_address")
    merged = cut_lineage(merge.merge_duplicates(d.master, "nhs_number", fields, (PLACEHOLDER_IDENTIFIER,)), "merged")
    materialize(merged.drop("surviving_id"), f"{state.run}/{MASTER}")
    links = materialize(merge.move_links(d.links, merged), f"{state.run}/{LINKS}")
    state.complete()
    counts = links.groupBy(F.col("patient_id").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    return merged.join(counts, "id", "left").select(
        "id", "surviving_id", "nhs_number", *fields, "last_modified_ts", F.coalesce("links", F.lit(0)).alias("links"))


def retention_purge(spark: SparkSession, tables_dir: str, run_date: str = RETENTION_RUN_DATE,
                    out_dir: str | None = None) -> DataFrame:
    """Write all six tables without the masters past their retention date and
    everything that belongs to them alone; returns the rows removed per table and key."""
    d = open_domain(spark, tables_dir)
    out = out_dir or scratch_path(spark, "retention")
    purge = retention.Purge(lambda df, name: materialize(df, f"{out}/{name}", mode="errorifexists"))
    gone = cut_lineage(d.master.where(retention.expired(run_date)).select("id").distinct(), "expired")
    uids = cut_lineage(retention.free_uids(d.links, gone), "free-uids")
    uid_of = {s: uids.where(F.col("source_id") == s).select("uid") for s in (PATIENTS, CLIENTS)}
    t = d.tables
    purge.remove(MASTER, d.master, "id", gone, "id")
    purge.remove(LINKS, d.links, "patient_id", gone, "id")
    purge.remove("private_client", t["private_client"], "client_id", uid_of[CLIENTS], "client_id")
    patients = purge.remove("patient", t["patient"], "id", uid_of[PATIENTS], "id")
    visits = purge.remove("appointment", t["appointment"], "patient_id", patients, "id")
    purge.remove("assessment", t["assessment"], "appointment_id", visits, "id")
    return purge.ledger()


def subject_care_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All care activity by golden record.  The dataset is written in ranges of
    ``patient_id`` and sorted by it, so that a read of one subject skips all
    other files and row groups; activity of no one is split like any other."""
    d = open_domain(spark, tables_dir)
    clients = latest_snapshot(d.tables["private_client"].where(F.col("client_id").isNotNull()), ["client_id"], ["lmd"])
    activity = care.care_activity(
        d.views["current_appointment"], d.views["current_assessment"], d.views["current_assessment_type"], clients,
        care.linked_masters(d.links, d.master), PATIENTS, CLIENTS)
    order = ["patient_id", "kind", "item_id"]
    return materialize(activity.repartitionByRange(*order).sortWithinPartitions(*order),
                       out_dir or scratch_path(spark, "subject-care"), mode="errorifexists")


def death_date_write_back(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Masters with the latest date of death among their patient records, a
    metadata field calculated from a plain column; saved for the next run."""
    state = RunState(spark, state_dir)
    d = open_domain(spark, tables_dir, **state.latest())
    _, rollups = metadata.metadata_build(d.master, d.links, d.views, [PATIENT_ROOT], [], DATE_OF_DEATH)
    updated = metadata.metadata_apply(d.master, rollups, [PATIENT_ROOT], DATE_OF_DEATH.field_names())
    updated = materialize(updated, f"{state.run}/{MASTER}")
    state.complete()
    return updated


def link_withdrawal(spark: SparkSession, tables_dir: str, withdrawn: DataFrame | None = None,
                    state_dir: str | None = None) -> DataFrame:
    """Take links back (ids in ``withdrawn``; by default all of the private
    clients) and restore the golden records behind them from the patient records
    that remain.  Links, master and the link behind each restored value are saved."""
    state = RunState(spark, state_dir)
    d = open_domain(spark, tables_dir, **state.latest())
    fields = IDENTITY_COLUMNS["patient"]
    versions = d.tables["patient"].select(F.col("id").cast("string").alias("uid"), F.col("last_modified").alias("last_modified_ts"),
                                          *[F.col(c).alias(f) for f, c in fields.items()])
    taken = d.links.where(F.col("source_id") == CLIENTS) if withdrawn is None else withdrawn
    result = withdrawal.withdraw_links(d.master, d.links, taken, versions, PATIENTS)
    materialize(result.links, f"{state.run}/{LINKS}")
    materialize(result.origins, f"{state.run}/restored_from")
    master = cut_lineage(result.master, "master-with-counts")
    materialize(master.select(*d.master.columns), f"{state.run}/{MASTER}")
    state.complete()
    return master.select("id", *fields, "last_modified_ts", "restored", "links")

"""Crosswalk upkeep and stewardship reports over the saved links and master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import open_domain
from kinship.jobs.state import LINKS, RunState
from kinship.operators import history, reports, veto
from kinship.operators.canonical import passes_filter, uid_text
from kinship.operators.links import refresh_links, source_watermark as watermarks, stage_source
from kinship.session import materialize


def link_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Register unseen source records as unassigned links and advance the
    timestamps of known links, over every registered source.  The link table
    is saved for the next run (see ``RunState``)."""
    state = RunState(spark, state_dir)
    d = open_domain(spark, tables_dir, **state.latest())
    d.require_valid_registry()
    links = materialize(refresh_links(d.links, d.views, d.sources), f"{state.run}/{LINKS}")
    state.complete()
    return links


def crosswalk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-source link counts, assignment and defects."""
    d = open_domain(spark, tables_dir)
    return reports.crosswalk_summary(d.links, d.master)


def master_link_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each master with how many links point to it, in total and per source."""
    d = open_domain(spark, tables_dir)
    return reports.master_link_counts(d.links, d.master, (1, 2))


def orphaned_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters no link points to any more."""
    d = open_domain(spark, tables_dir)
    return reports.orphaned_masters(d.links, d.master)


def cross_source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters confirmed by links from two or more sources."""
    d = open_domain(spark, tables_dir)
    return reports.cross_source_overlap(d.links, d.master)


def duplicate_identifier_masters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """National identifiers held by more than one master."""
    return reports.duplicate_identifier_masters(open_domain(spark, tables_dir).master)


def link_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk rows that break an invariant, one row per problem."""
    d = open_domain(spark, tables_dir)
    keys = {s.id: d.tables[s.root_table_name].select(uid_text(F.col(s.uid_field)).alias("uid"))
            .where(F.col("uid").isNotNull()) for s in d.sources}
    return reports.link_integrity_report(d.links, d.master, keys)


def unassigned_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unassigned links with the reason each stays unresolved."""
    d = open_domain(spark, tables_dir)
    return reports.unassigned_backlog(d.links, d.person_records())


def filtered_new_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current priority-1 records kept out of the crosswalk by the admission filter."""
    d = open_domain(spark, tables_dir)
    s = d.sources[0]
    root = d.views.view(s.root_view_name)
    kept_out = root.where(F.col(s.uid_field).isNotNull() & ~passes_filter(s))
    linked = d.links.where(F.col("source_id") == F.lit(s.id)).select("uid").where(F.col("uid").isNotNull())
    out = kept_out.join(linked, uid_text(F.col(s.uid_field)) == linked["uid"], "left_anti")
    return out.select(F.col(s.uid_field).alias("id"), "date_of_death",
                      F.col(s.last_modified_ts_field).alias("last_modified"))


def golden_record_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record behind each master, with disagreeing field counts."""
    d = open_domain(spark, tables_dir)
    return reports.golden_record_sources(d.links, d.master, d.person_records())


def identifier_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records matching a master by name or email rules with a different identifier."""
    d = open_domain(spark, tables_dir)
    rules = [(i + 1, r) for i, r in enumerate(PATIENT_RULES) if "nhs_number" not in r.keys]
    return reports.identifier_conflicts(d.person_records(), d.master, rules)


def entity_appointment_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per master, care activity reached through its priority-1 links."""
    d = open_domain(spark, tables_dir)
    return reports.entity_activity(d.links, d.views["current_appointment"], d.views["current_assessment"],
                                   d.sources[0].id, d.master, d.tables["patient"])


def source_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered source, how current the crosswalk is: current records and
    their newest time, links and their newest time, the restaging watermark
    and how many links the next resolution would stage (zero when disabled)."""
    d = open_domain(spark, tables_dir)
    recs = d.records().groupBy("source_id").agg(F.count(F.lit(1)).alias("records"),
                                                F.max("last_modified_ts").alias("newest_record_ts"))
    lk = d.links.groupBy("source_id").agg(F.count(F.lit(1)).alias("links"),
                                          F.max("last_modified_ts").alias("newest_link_ts"))
    staged = spark.createDataFrame([], "source_id bigint")
    for s in d.sources:
        if s.enabled:
            staged = staged.unionByName(stage_source(d.links, d.master, d.views, s).select("source_id"))
    pending = staged.groupBy("source_id").agg(F.count(F.lit(1)).alias("pending"))
    wm = watermarks(d.master, d.links, d.tables["source_registry"])
    out = wm.join(recs, "source_id", "left").join(lk, "source_id", "left").join(pending, "source_id", "left")
    return out.select("source_id", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                      "newest_record_ts", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"),
                      "newest_link_ts", "watermark", F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"))


def golden_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The identity versions of each master over the saved runs."""
    return history.identity_versions(open_domain(spark, tables_dir).tables["patient_master_run"])


def identifier_veto_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dry run of the veto on conflicting identifiers: which master each
    record would match, and how many the veto refuses."""
    d = open_domain(spark, tables_dir)
    return veto.matches_with_veto(d.person_records(), d.master, PATIENT_RULES)

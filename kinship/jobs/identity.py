"""Canonical records, match candidates, create steps and staging.

These jobs expose each step of identity resolution on its own, over the
current records of both sources, so a data steward can inspect what the
waterfall will do before it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.config import IDENTITY_FIELDS
from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import open_domain
from kinship.operators.canonical import (CANONICAL_COLUMNS, canonicalize, drop_unmatchable, source_filter,
                                         source_records, unmatchable)
from kinship.operators.links import source_watermark as watermark_per_source, stage_source
from kinship.operators.matching import (apply_survivorship, candidates, create_masters, survivorship_updates,
                                        unmatched)
from kinship.operators.snapshot import latest_snapshot

RECORD_COLUMNS = ("source_id",) + CANONICAL_COLUMNS
RULE = {r.name: r for r in PATIENT_RULES}


def _matchable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = open_domain(spark, tables_dir)
    frames = [drop_unmatchable(source_records(d.views, s), s) for s in d.person_sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def canonical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records of every source mapped onto the canonical identity fields."""
    return open_domain(spark, tables_dir).records().select(*RECORD_COLUMNS)


def unmatchable_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current records too sparse to match under their source's minimum-identity rule."""
    d = open_domain(spark, tables_dir)
    frames = [d.source_records(s.id).where(unmatchable(s)) for s in d.sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*RECORD_COLUMNS)


def _candidates(spark: SparkSession, tables_dir: str, rule: str) -> DataFrame:
    master = open_domain(spark, tables_dir).master
    return candidates(_matchable_records(spark, tables_dir), master, RULE[rule])


def match_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 1 candidates: records whose national identifier equals a master's."""
    return _candidates(spark, tables_dir, "identifier")


def match_name_dob_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 2 candidates: equal first name, last name, birth date and post code."""
    return _candidates(spark, tables_dir, "name_dob_postcode")


def match_email_dob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule 3 candidates: equal email address and birth date."""
    return _candidates(spark, tables_dir, "email_dob")


def pool_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matchable records that no master matches by any rule: candidates for new masters."""
    master = open_domain(spark, tables_dir).master
    return unmatched(_matchable_records(spark, tables_dir), master, PATIENT_RULES).select(*RECORD_COLUMNS)


def _admitted_records(spark: SparkSession, tables_dir: str, source_id: int) -> DataFrame:
    """Current records of one source that pass its admission filter."""
    d = open_domain(spark, tables_dir)
    s = d.source(source_id)
    root = source_filter(d.views.view(s.root_view_name), s)
    recs = canonicalize(root, s).where(F.col("uid").isNotNull())
    return latest_snapshot(recs, ["uid"], ["last_modified_ts"])


def create_by_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-load masters by national identifier from the priority-1 source."""
    d = open_domain(spark, tables_dir)
    first = d.sources[0]
    recs = drop_unmatchable(_admitted_records(spark, tables_dir, first.id), first)
    return create_masters(recs, RULE["identifier"], tie=("uid",)).select(
        "nhs_number", "first_name", "last_name", "dob", "post_code", "email_address", "last_modified_ts")


def create_by_name_dob_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters for identifier-less records by name, birth date and post code."""
    d = open_domain(spark, tables_dir)
    recs = _admitted_records(spark, tables_dir, d.sources[0].id)
    return create_masters(recs, RULE["name_dob_postcode"], tie=("uid",)).select(
        "first_name", "last_name", "dob", "post_code", "nhs_number", "email_address", "last_modified_ts")


def create_by_email_dob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters for records carrying only email and birth date, one per pair."""
    recs = open_domain(spark, tables_dir).person_records()
    return create_masters(recs, RULE["email_dob"], tie=("source_id", "uid")).select(
        "email_address", "dob", "nhs_number", "first_name", "last_name", "post_code", "last_modified_ts")


def source_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the newest change time of the masters it links to."""
    d = open_domain(spark, tables_dir)
    return watermark_per_source(d.master, d.links, d.tables["source_registry"])


def stage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each enabled source that need resolving, with canonical fields."""
    d = open_domain(spark, tables_dir)
    frames = [stage_source(d.links, d.master, d.views, s) for s in d.sources if s.enabled]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def master_survivorship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh masters from newer priority-1 records matched by identifier."""
    d = open_domain(spark, tables_dir)
    first = d.sources[0]
    recs = drop_unmatchable(d.source_records(first.id), first)
    updates = survivorship_updates(recs, d.master, RULE["identifier"], tie=("uid",))
    out = apply_survivorship(d.master.select("id", *IDENTITY_FIELDS, "last_modified_ts", "last_modified_by"),
                             updates, first.author)
    return out

"""Crosswalk health and stewardship reports.

Each report is a few aggregations and equi-joins.  Joins against the master
or against distinct key sets are many-to-one, so no report multiplies rows;
counts that must not double-count repeated links deduplicate first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.config import IDENTITY_FIELDS
from kinship.operators.canonical import unmatchable
from kinship.operators.joins import skew_safe_left_join


def _master_ids(master: DataFrame) -> DataFrame:
    return master.select(F.col("id").alias("patient_id")).distinct().withColumn("_known", F.lit(True))


def crosswalk_summary(links: DataFrame, master: DataFrame) -> DataFrame:
    """Per source id in the crosswalk (NULL is a group): size, assignment and defects."""
    flagged = links.join(_master_ids(master), "patient_id", "left")
    main = flagged.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.count_distinct("uid").alias("distinct_uids"),
        F.count("patient_id").alias("assigned"),
        F.sum(F.col("patient_id").isNull().cast("long")).alias("unassigned"),
        F.count_distinct("patient_id").alias("distinct_masters"),
        F.sum((F.col("patient_id").isNotNull() & F.col("_known").isNull()).cast("long")).alias("dangling"),
        F.sum(F.col("uid").isNull().cast("long")).alias("null_uid"),
    )
    per_uid = links.where(F.col("uid").isNotNull()).groupBy("source_id", "uid").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_uid.groupBy(F.col("source_id").alias("_sid")).agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("repeated_uid_rows"))
    out = main.join(repeated, main["source_id"].eqNullSafe(repeated["_sid"]), "left")
    return out.select("source_id", "link_rows", "distinct_uids", "assigned", "unassigned", "distinct_masters",
                      "dangling", "null_uid",
                      F.coalesce("repeated_uid_rows", F.lit(0)).cast("bigint").alias("repeated_uid_rows"))


def master_link_counts(links: DataFrame, master: DataFrame, source_ids: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Each master with its link count, in total and per source."""
    per = links.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("links"),
        *[F.sum((F.col("source_id") == F.lit(s)).cast("long")).alias(f"source_{s}_links") for s in source_ids],
        F.count_distinct("source_id").alias("sources"),
    )
    out = master.select("id").join(per, master["id"] == per["patient_id"], "left")
    cols = ["links"] + [f"source_{s}_links" for s in source_ids] + ["sources"]
    return out.select("id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def orphaned_masters(links: DataFrame, master: DataFrame) -> DataFrame:
    """Masters that no link points to."""
    pointed = links.where(F.col("patient_id").isNotNull()).select(F.col("patient_id").alias("id"))
    return master.join(pointed, "id", "left_anti").select("id", "nhs_number", "last_modified_ts", "last_modified_by")


def cross_source_overlap(links: DataFrame, master: DataFrame) -> DataFrame:
    """Masters with links from at least two distinct sources."""
    per = links.where(F.col("patient_id").isNotNull()).groupBy(F.col("patient_id").alias("id")).agg(
        F.count_distinct("source_id").alias("sources"), F.count(F.lit(1)).alias("links"))
    return per.where(F.col("sources") >= 2).join(master.select("id").distinct(), "id", "left_semi") \
              .select("id", F.col("sources").cast("bigint"), F.col("links").cast("bigint"))


def duplicate_identifier_masters(master: DataFrame) -> DataFrame:
    """National identifiers held by two or more masters."""
    return (master.where(F.col("nhs_number").isNotNull()).groupBy("nhs_number")
            .agg(F.count(F.lit(1)).alias("master_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .where(F.col("master_count") >= 2))


def link_integrity_report(links: DataFrame, master: DataFrame, source_keys: dict[int, DataFrame]) -> DataFrame:
    """Every (link, problem) for crosswalk rows that break an invariant.

    ``source_keys`` maps a source id to a one-column DataFrame ``uid`` of the
    text keys present in that source's table (any version).
    """
    per_uid = (links.where(F.col("uid").isNotNull() & F.col("source_id").isNotNull())
               .groupBy("source_id", "uid").agg(F.count(F.lit(1)).alias("_n")))
    keys = None
    for sid, df in source_keys.items():
        k = df.select(F.lit(sid).cast("bigint").alias("source_id"), "uid").distinct().withColumn("_rec", F.lit(True))
        keys = k if keys is None else keys.unionByName(k)
    j = (links.join(_master_ids(master), "patient_id", "left")
         .join(per_uid, ["source_id", "uid"], "left")
         .join(keys, ["source_id", "uid"], "left"))
    problems = F.array(
        F.when(F.col("uid").isNull(), F.lit("null_uid")),
        F.when(F.col("_n") > 1, F.lit("repeated_uid")),
        F.when(F.col("patient_id").isNotNull() & F.col("_known").isNull(), F.lit("dangling_master")),
        F.when(F.col("last_modified_ts").isNull(), F.lit("null_timestamp")),
        F.when(F.col("uid").isNotNull() & F.col("_rec").isNull(), F.lit("missing_record")),
    )
    return (j.select(F.col("id").alias("link_id"), "source_id", "uid", F.explode(problems).alias("problem"))
            .where(F.col("problem").isNotNull()))


def unassigned_backlog(links: DataFrame, records: DataFrame, sources=None) -> DataFrame:
    """Unassigned links with the reason each stays unresolved."""
    recs = records.select("source_id", "uid", *IDENTITY_FIELDS).withColumn("_rec", F.lit(True))
    j = links.where(F.col("patient_id").isNull()).join(recs, ["source_id", "uid"], "left")
    names = [F.col("first_name"), F.col("last_name"), F.col("post_code")]
    some_null = F.greatest(*[c.isNull() for c in names])
    all_null = F.least(*[c.isNull() for c in names])
    partial = (F.col("nhs_number").isNull() & F.col("email_address").isNotNull() & F.col("dob").isNotNull()
               & some_null & ~all_null)
    reason = (F.when(F.col("uid").isNull() | F.col("_rec").isNull(), "no_record")
              .when(unmatchable(None), "unmatchable")
              .when(partial, "partial_identity")
              .otherwise("pending"))
    return j.select(F.col("id").alias("link_id"), "source_id", "uid", reason.alias("reason"))


def golden_record_sources(links: DataFrame, master: DataFrame, records: DataFrame) -> DataFrame:
    """Every source record behind each master, with how many identity fields
    disagree with the master (both set and different)."""
    m = master.select(F.col("id").alias("patient_id"), *[F.col(f).alias(f"_m_{f}") for f in IDENTITY_FIELDS])
    j = (links.where(F.col("patient_id").isNotNull())
         .select(F.col("id").alias("link_id"), "patient_id", "source_id", "uid")
         .join(m, "patient_id").join(records, ["source_id", "uid"]))
    diff = sum((F.coalesce(F.col(f) != F.col(f"_m_{f}"), F.lit(False))).cast("int") for f in IDENTITY_FIELDS)
    return j.select("link_id", "patient_id", "source_id", "uid", "last_modified_ts", *IDENTITY_FIELDS,
                    diff.cast("int").alias("differing_fields"))


def identifier_conflicts(records: DataFrame, master: DataFrame, rules) -> DataFrame:
    """(record, master, rule) where a non-identifier rule matches but both
    identifiers are set and differ.  ``rules`` is a list of (number, MatchRule)."""
    out = None
    for number, rule in rules:
        m = master.where(rule.has_keys() & F.col("nhs_number").isNotNull()).select(
            F.col("id").alias("patient_id"), F.col("nhs_number").alias("master_nhs"), *rule.keys)
        r = records.where(rule.has_keys() & F.col("nhs_number").isNotNull()).select(
            "source_id", "uid", F.col("nhs_number").alias("record_nhs"), *rule.keys)
        j = (r.join(m, list(rule.keys)).where(F.col("record_nhs") != F.col("master_nhs"))
             .select("source_id", "uid", "patient_id", F.lit(number).cast("int").alias("rule"), "record_nhs",
                     "master_nhs"))
        out = j if out is None else out.unionByName(j)
    return out


def entity_activity(links: DataFrame, appointments: DataFrame, assessments: DataFrame, source_id: int,
                    master: DataFrame | None = None, patients: DataFrame | None = None) -> DataFrame:
    """Per master with a link of ``source_id``: appointments, attendance,
    assessments and clinicians reached through those links.

    With ``patients``, links to patients that the extract does not have are left
    out.  Links are deduplicated to (master, uid) first so repeated links never
    double-count.  Assessments are pre-aggregated per appointment, so the
    appointment join stays many-to-one.
    """
    lk = links.where((F.col("source_id") == F.lit(source_id)) & F.col("patient_id").isNotNull()
                     & F.col("uid").isNotNull())
    if master is not None:
        lk = lk.join(master.select(F.col("id").alias("patient_id")), "patient_id", "left_semi")
    lk = lk.select(F.col("patient_id").alias("_master"), F.col("uid").alias("_uid")).distinct()
    if patients is not None:
        lk = lk.join(patients.select(F.col("id").cast("string").alias("_uid")), "_uid", "left_semi")
    per_appt = (assessments.where(F.col("id").isNotNull() & F.col("appointment_id").isNotNull())
                .groupBy(F.col("appointment_id").alias("_appt")).agg(F.count(F.lit(1)).alias("_assessments")))
    appts = (appointments.where(F.col("patient_id").isNotNull())
             .select(F.col("id").alias("_appt"), F.col("patient_id").cast("string").alias("_a_uid"),
                     "clinician_name", "actual_date", "cancelled", F.lit(True).alias("_hit"))
             .join(per_appt, "_appt", "left"))
    j = skew_safe_left_join(lk, appts, F.col("_uid"), F.col("_a_uid"))
    attended = F.col("_appt").isNotNull() & F.col("actual_date").isNotNull() & ~F.coalesce(F.col("cancelled"), F.lit(False))
    base = j.groupBy(F.col("_master").alias("patient_id")).agg(
        F.count("_appt").alias("appointments"),
        F.sum(F.when(attended, 1).otherwise(0)).cast("bigint").alias("attended"),
        F.sum(F.when(F.col("_appt").isNotNull() & F.coalesce(F.col("cancelled"), F.lit(False)), 1).otherwise(0))
        .cast("bigint").alias("cancelled"),
        F.min(F.when(F.col("_hit"), F.col("actual_date"))).alias("first_actual_date"),
        F.max(F.when(F.col("_hit"), F.col("actual_date"))).alias("last_actual_date"),
        F.coalesce(F.sum(F.when(F.col("_appt").isNotNull(), F.col("_assessments"))), F.lit(0))
        .cast("bigint").alias("assessments"),
    )
    clin = (j.where(F.col("clinician_name").isNotNull()).select(F.col("_master").alias("patient_id"), "clinician_name")
            .distinct().groupBy("patient_id").agg(F.count(F.lit(1)).alias("clinicians")))
    return base.join(clin, "patient_id", "left").select(
        "patient_id", "appointments", "attended", "cancelled", "first_actual_date", "last_actual_date",
        "assessments", F.coalesce("clinicians", F.lit(0)).cast("bigint").alias("clinicians"))

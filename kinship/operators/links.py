"""The crosswalk: one link per (source, uid) pointing at a golden record.

Link upkeep runs for every registered source, enabled or not:

* ``register_links`` adds an unassigned link for each unseen (source, uid)
  among root rows that pass the source's admission filter;
* ``touch_links`` raises a link's timestamp to the newest source time when that
  is strictly newer (a null link timestamp never rises).

Both aggregate the root rows to one row per uid first (partial aggregation
map-side), so the join with the link table is one-to-one per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.config import Source
from kinship.operators.canonical import drop_unmatchable, root_uid_rows, source_records
from kinship.operators.ids import assign_ids, max_id
from kinship.session import cut_lineage
from kinship.sources.catalog import ViewCatalog

LINK_COLUMNS = ("id", "patient_id", "source_id", "uid", "last_modified_ts", "last_modified_by")
LINK_REFRESH_AUTHOR = "link_refresh"
WATERMARK_FLOOR = "1900-01-01 00:00:00"


def uid_summary(views: ViewCatalog, source: Source) -> DataFrame:
    """Per non-null uid of a source's root: newest ts over all rows, newest ts
    over admitted rows, and whether any row is admitted."""
    rows = root_uid_rows(views, source).where(F.col("uid").isNotNull())
    return rows.groupBy("uid").agg(
        F.max("ts").alias("ts"),
        F.max(F.when(F.col("admitted"), F.col("ts"))).alias("admitted_ts"),
        F.max(F.col("admitted").cast("int")).alias("admitted"),
    ).select(F.lit(source.id).cast("bigint").alias("source_id"), "uid", "ts", "admitted_ts",
             (F.col("admitted") == 1).alias("admitted"))


def touch_links(links: DataFrame, summary: DataFrame, author: str = LINK_REFRESH_AUTHOR) -> DataFrame:
    """Raise link timestamps where the source's newest time is strictly newer."""
    s = summary.select("source_id", "uid", F.col("ts").alias("_src_ts"))
    joined = links.join(s, ["source_id", "uid"], "left")
    newer = F.col("_src_ts") > F.col("last_modified_ts")  # NULL on either side is not newer
    newer = F.coalesce(newer, F.lit(False))
    return joined.select(
        "id", "patient_id", "source_id", "uid",
        F.when(newer, F.col("_src_ts")).otherwise(F.col("last_modified_ts")).alias("last_modified_ts"),
        F.when(newer, F.lit(author)).otherwise(F.col("last_modified_by")).alias("last_modified_by"),
    )


def register_links(links: DataFrame, summary: DataFrame, author: str = LINK_REFRESH_AUTHOR,
                   base: int | Column | None = None) -> DataFrame:
    """New unassigned links for admitted (source, uid) pairs with no link yet.

    Ids continue above every existing id, in (source_id, uid) order.
    """
    fresh = (summary.where(F.col("admitted"))
             .join(links.select("source_id", "uid").where(F.col("uid").isNotNull()), ["source_id", "uid"], "left_anti")
             .select("source_id", "uid", F.col("admitted_ts").alias("last_modified_ts")))
    numbered = assign_ids(fresh, ["source_id", "uid"], base=max_id(links) if base is None else base)
    return numbered.select("id", F.lit(None).cast("bigint").alias("patient_id"), "source_id", "uid",
                           "last_modified_ts", F.lit(author).alias("last_modified_by"))


def _summaries(views: ViewCatalog, sources: list[Source]) -> DataFrame:
    """``uid_summary`` of all sources, written since links are compared with it twice."""
    return cut_lineage(reduce(DataFrame.unionByName, [uid_summary(views, s) for s in sources]), "uid-summary")


def refresh_links(links: DataFrame, views: ViewCatalog, sources: list[Source],
                  author: str = LINK_REFRESH_AUTHOR) -> DataFrame:
    """Daily link upkeep over all sources: touch known links, register unseen ones."""
    summary, links = _summaries(views, sources), links.select(*LINK_COLUMNS)
    return touch_links(links, summary, author).unionByName(register_links(links, summary, author))


def link_changes(links: DataFrame, views: ViewCatalog, sources: list[Source],
                 author: str = LINK_REFRESH_AUTHOR) -> DataFrame:
    """Only the links that daily upkeep touches or registers."""
    summary, links = _summaries(views, sources), links.select(*LINK_COLUMNS)
    newer = summary.select("source_id", "uid", F.col("ts").alias("_src_ts"))
    touched = links.join(newer, ["source_id", "uid"]).where(F.col("_src_ts") > F.col("last_modified_ts")).select(
        "id", "patient_id", "source_id", "uid", F.col("_src_ts").alias("last_modified_ts"), F.lit(author).alias("last_modified_by"))
    return touched.unionByName(register_links(links, summary, author))


def source_watermark(master: DataFrame, links: DataFrame, source_ids: DataFrame) -> DataFrame:
    """Per source, the newest master timestamp among masters it links to.

    A master linked several times counts once (``max`` is idempotent); sources
    with no linked master get 1900-01-01.
    """
    linked = (links.where(F.col("patient_id").isNotNull()).select("source_id", "patient_id").distinct()
              .join(master.select(F.col("id").alias("patient_id"), "last_modified_ts"), "patient_id"))
    per_source = linked.groupBy("source_id").agg(F.max("last_modified_ts").alias("watermark"))
    return (source_ids.select(F.col("id").alias("source_id")).join(per_source, "source_id", "left")
            .select("source_id", F.coalesce("watermark", F.lit(WATERMARK_FLOOR).cast("timestamp_ntz"))
                    .alias("watermark")))


def stage_records(links: DataFrame, records: DataFrame, source: Source) -> DataFrame:
    """Every link of one source whose record is among ``records`` and passes the
    unmatchable rule, with the record's canonical fields."""
    staged = (links.where(F.col("source_id") == F.lit(source.id)).select(F.col("id").alias("link_id"), "source_id", "uid")
              .join(records.drop("source_id"), "uid"))
    return drop_unmatchable(staged, source).select("link_id", "source_id", *[c for c in records.columns if c != "source_id"])


def stage_changes(links: DataFrame, records: DataFrame, watermark: Column | None, source: Source,
                  touched: DataFrame | None = None) -> DataFrame:
    """Links of one source that need resolving, with their record's canonical fields.

    A link is staged when it is unassigned, or when its timestamp is strictly
    after the source's watermark, or (when ``touched`` link ids are given)
    when link upkeep advanced it in this run; the record must pass the
    unmatchable rule.  ``records`` are the source's canonical records (one per
    uid).  Repeated links for one uid are each staged.
    """
    src_links = links.where(F.col("source_id") == F.lit(source.id))
    due = F.col("patient_id").isNull()
    if watermark is not None:
        due = due | F.coalesce(F.col("last_modified_ts") > watermark, F.lit(False))
    if touched is not None:
        src_links = src_links.join(touched.select("id").distinct().withColumn("_touched", F.lit(True)), "id", "left")
        due = due | F.coalesce(F.col("_touched"), F.lit(False))
    return stage_records(src_links.where(due), records, source)


def stage_source(links: DataFrame, master: DataFrame, views: ViewCatalog, source: Source,
                 touched: DataFrame | None = None) -> DataFrame:
    """Stage one source against the master's current watermark for it (and,
    when given, the links that link upkeep touched in this run)."""
    linked = links.where((F.col("source_id") == F.lit(source.id)) & F.col("patient_id").isNotNull())
    wm = (linked.select("patient_id").distinct()
          .join(master.select(F.col("id").alias("patient_id"), "last_modified_ts"), "patient_id")
          .select(F.coalesce(F.max("last_modified_ts"), F.lit(WATERMARK_FLOOR).cast("timestamp_ntz")))
          .scalar())
    return stage_changes(links, source_records(views, source, with_source_id=False), wm, source, touched)

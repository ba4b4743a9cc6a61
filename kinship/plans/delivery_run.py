"""Runs that read only what was delivered since each source was last resolved.

A run that stages links by the newest time of a source's golden records can
skip a change, since another source may have raised that time; and it ranks
every version ever extracted to find the current ones.  Here a log tells which
deliveries each source has been resolved to, and a run stages every record of
the others.  Three small things are remembered in place of old deliveries:

* the newest version seen of each record of a versioned extract, so that a
  version that arrives late does not replace a newer one;
* the records that found no golden record and could not start one, which are
  tried again in every run, as a new golden record may match them;
* the log itself, one row per source and delivery.

A source that is switched on later is resolved from its own first delivery.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.config import Source
from kinship.operators.canonical import source_records, uid_text
from kinship.operators.layers import LayeredTable
from kinship.operators.links import LINK_COLUMNS, link_changes, stage_records
from kinship.operators.matching import MatchRule
from kinship.plans.resolve import by_priority, resolve_layers
from kinship.session import cut_lineage
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from kinship.sources.deliveries import Deliveries

LOG_SCHEMA = "source_id bigint, delivery string, resolved boolean"
VERSION_SCHEMA = "extract string, key string, loaded timestamp_ntz, changed timestamp_ntz"


@dataclass(frozen=True)
class DeliveryState:
    """What a run starts from and leaves; the last three are None before the first."""

    links: DataFrame
    master: DataFrame
    log: DataFrame | None = None       # LOG_SCHEMA
    versions: DataFrame | None = None  # VERSION_SCHEMA
    waiting: DataFrame | None = None   # source_id and canonical columns of records without a golden record


def root_table(source: Source, views: Mapping[str, ViewDef]) -> str:
    view = views.get(source.root_view_name)
    return view.table if view else source.root_view_name


def _newest_versions(tables: Mapping[str, DataFrame], versioned: Mapping[str, ViewDef], seen: DataFrame) -> DataFrame:
    """``seen`` brought up to date with the delivered rows."""
    delivered = [tables[t].select(F.lit(t).alias("extract"), uid_text(F.col(v.key)).alias("key"),
                                  F.col(v.load_ts).cast("timestamp_ntz").alias("loaded"),
                                  F.col(v.business_ts).cast("timestamp_ntz").alias("changed")).where(F.col("key").isNotNull())
                 for t, v in versioned.items()]
    return (reduce(DataFrame.unionByName, delivered, seen).groupBy("extract", "key")
            .agg(F.max(F.struct("loaded", "changed")).alias("newest")).select("extract", "key", "newest.*"))


def _current_rows(rows: DataFrame, table: str, view: ViewDef, versions: DataFrame) -> DataFrame:
    """The delivered rows that no version seen so far outranks."""
    newest = versions.where(F.col("extract") == table).select("key", "loaded", "changed").alias("newest")
    return rows.join(newest, (uid_text(rows[view.key]) == F.col("newest.key"))
                     & rows[view.load_ts].cast("timestamp_ntz").eqNullSafe(F.col("newest.loaded"))
                     & rows[view.business_ts].cast("timestamp_ntz").eqNullSafe(F.col("newest.changed")), "left_semi")


def _delivered_records(views: ViewCatalog, source: Source, links: DataFrame) -> DataFrame:
    """The delivered canonical records that are current.  A link has the newest
    time of its record in a feed, so an older row of the feed came late."""
    records = source_records(views, source, with_source_id=False)
    if views.is_unique_by(source.root_view_name, source.uid_field):
        return records
    newest = links.where(F.col("source_id") == source.id).groupBy("uid").agg(F.max("last_modified_ts").alias("_newest"))
    late = F.col("_newest").isNotNull() & ~F.coalesce(F.col("last_modified_ts") >= F.col("_newest"), F.lit(False))
    return records.join(newest, "uid", "left").where(~late).select(*records.columns)


def resolve_delivered(views: ViewCatalog, delivered: Sequence[Source], sources: Sequence[Source],
                      rules: tuple[MatchRule, ...],
                      before: DeliveryState) -> tuple[LayeredTable, LayeredTable, DataFrame | None]:
    """Links, golden records and waiting records after the rows that ``views`` holds of
    the ``delivered`` sources.  The layers of the first two are this run's changes."""
    links_before = before.links.select(*LINK_COLUMNS)
    links = LayeredTable(links_before).with_changes(link_changes(links_before, views, list(delivered)), "refreshed-links")
    master = LayeredTable(before.master)
    pools = []
    for source in by_priority(sources):
        found = []
        if source in delivered:
            found.append(_delivered_records(views, source, links.table()))
        if before.waiting is not None:
            waiting = before.waiting.where(F.col("source_id") == source.id).drop("source_id")
            found.append(waiting.join(found[0].select("uid"), "uid", "left_anti") if found else waiting)
        if found:
            pool = cut_lineage(stage_records(links.table(), reduce(DataFrame.unionByName, found), source), "delivered-pool")
            master, links = resolve_layers(pool, master, links, rules, source.author)
            pools.append(pool)

    open_links = links.table().where(F.col("patient_id").isNull()).select(F.col("id").alias("link_id"))
    waiting = (reduce(DataFrame.unionByName, pools).join(open_links, "link_id", "left_semi").drop("link_id").distinct()
               if pools else before.waiting)
    return links, master, waiting


def run_deliveries(deliveries: Deliveries, views: Mapping[str, ViewDef], sources: Sequence[Source],
                   rules: tuple[MatchRule, ...], before: DeliveryState) -> DeliveryState:
    """Link upkeep and resolution over the deliveries that a source has not been
    resolved to yet; without any, ``before`` comes back.  The returned tables
    are not written yet."""
    spark = deliveries.spark
    log = before.log if before.log is not None else spark.createDataFrame([], LOG_SCHEMA)
    done = {(r["source_id"], r["delivery"]): r["resolved"] for r in log.collect()}  # one row per source and delivery
    landed = {s.id: deliveries.names(root_table(s, views)) for s in sources}
    due: dict[str, set[str]] = {}
    for s in sources:
        if new := {n for n in landed[s.id] if not (done.get((s.id, n)) if s.enabled else (s.id, n) in done)}:
            due.setdefault(root_table(s, views), set()).update(new)
    if not due:
        return before

    tables = {t: deliveries.rows(t, names) for t, names in due.items()}
    versioned = {v.table: v for v in views.values() if v.versioned and v.table in due}
    versions = before.versions if before.versions is not None else spark.createDataFrame([], VERSION_SCHEMA)
    if versioned:
        versions = cut_lineage(_newest_versions(tables, versioned, versions), "record-versions")
        tables |= {t: _current_rows(tables[t], t, v, versions) for t, v in versioned.items()}
    catalog = ViewCatalog(TableSet(spark, deliveries.folder, tables), dict(views))
    delivered = [s for s in sources if root_table(s, views) in due]
    links, master, waiting = resolve_delivered(catalog, delivered, sources, rules, before)
    done |= {(s.id, n): s.enabled or done.get((s.id, n), False) for s in sources for n in landed[s.id]}
    return replace(before, links=links.table(), master=master.table(), versions=versions, waiting=waiting,
                   log=spark.createDataFrame([(*key, resolved) for key, resolved in done.items()], LOG_SCHEMA))

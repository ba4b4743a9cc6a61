"""Keeping per-source metadata current without a full rebuild.

The stored per-source table has one row per (source_id, patient_id, uid).  A
refresh finds the (source, uid) pairs whose inputs changed, deletes their
rows and recomputes just those through the same join graph, so the result
equals a full rebuild while the work grows with the change, not the tables.

A pair is dirty when

* a row of any view in its source's join graph changed: changed ids are
  propagated from children to parents along the configured edges, using
  every stored version of a changed id (an appointment that moved between
  patients dirties both patients);
* its link changed (added, removed, re-pointed), or the master it points to
  appeared or disappeared.

``deltas`` maps a table name to the rows that landed since the last refresh.
Changed ids are small next to the tables, so the propagation joins are
semi-joins that AQE broadcasts when its measured size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.config import Edge, MetadataConfig, Source
from kinship.operators import metadata as md
from kinship.operators.canonical import uid_text
from kinship.sources.catalog import ViewCatalog


def stored_rollups(per_uid: DataFrame, sources: list[Source], config: MetadataConfig) -> dict[int, DataFrame]:
    """Per source with calculations, the stored table rolled up per master."""
    known = {s.id for s in sources}
    return {sid: per_uid.where(F.col("source_id") == F.lit(sid)).groupBy("patient_id").agg(
                *[F.call_function(f.aggregation_method.lower(), F.col(f.field_name)).alias(f.field_name)
                  for f, _ in config.calcs_for(sid)])
            for sid in config.source_ids() if sid in known and config.calcs_for(sid)}


def per_source_rows(master: DataFrame, links: DataFrame, views: ViewCatalog, sources: list[Source],
                    edges: list[Edge], config: MetadataConfig, only: DataFrame | None = None) -> DataFrame:
    """Metadata per (source_id, patient_id, uid) for every source with
    calculations; ``only`` (source_id, uid) restricts the links considered."""
    fields = config.field_names()
    frames = []
    by_id = {s.id: s for s in sources}
    for sid in config.source_ids():
        source = by_id.get(sid)
        calcs = config.calcs_for(sid)
        if source is None or not calcs:
            continue
        lk = links
        if only is not None:
            lk = links.join(only.where(F.col("source_id") == F.lit(sid)).select("source_id", "uid"),
                            ["source_id", "uid"], "left_semi")
        per = md.source_metadata(md.entity_spine(master, lk, views, source), views, source, edges, calcs)
        cols = [F.lit(sid).cast("bigint").alias("source_id"), F.col(md.ENTITY).alias("patient_id"),
                F.col(md.UID).alias("uid")]
        for f in fields:
            cols.append(F.col(f) if f in per.columns else F.lit(None).cast(md._field_type(f) or "string").alias(f))
        frames.append(per.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _view_table(views: ViewCatalog, name: str) -> tuple[str, str]:
    d = views.defs.get(name)
    return (d.table, d.key) if d else (name, "id")


def dirty_root_uids(views: ViewCatalog, source: Source, edges: list[Edge],
                    deltas: dict[str, DataFrame]) -> DataFrame | None:
    """Root keys (as text) of ``source`` whose join graph saw a changed row."""
    graph = [e for e in edges if e.source_id == source.id and e.fk_view != source.root_view_name]
    dirty: dict[str, DataFrame] = {}
    for view in {source.root_view_name} | {e.fk_view for e in graph} | {e.pk_view for e in graph}:
        table, key = _view_table(views, view)
        if table in deltas:
            dirty[view] = deltas[table].select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    for e in sorted(graph, key=lambda e: (e.sort_order, e.id), reverse=True):
        if e.fk_view not in dirty:
            continue
        ctable, ckey = _view_table(views, e.fk_view)
        ptable, pkey = _view_table(views, e.pk_view)
        # Join values of every stored version of the changed child rows.
        child_rows = views.tables.table(ctable).join(dirty[e.fk_view].withColumnRenamed("_k", ckey), ckey,
                                                     "left_semi")
        vals = child_rows.select(F.col(e.fk_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
        if e.pk_column == pkey:
            parent_ids = vals.select(F.col("_v").alias("_k"))
        else:
            parent_ids = (views.tables.table(ptable).join(vals, F.col(e.pk_column) == F.col("_v"), "left_semi")
                          .select(F.col(pkey).alias("_k")).distinct())
        dirty[e.pk_view] = parent_ids if e.pk_view not in dirty else dirty[e.pk_view].unionByName(parent_ids).distinct()
    root = dirty.get(source.root_view_name)
    if root is None:
        return None
    return root.select(F.lit(source.id).cast("bigint").alias("source_id"), uid_text(F.col("_k")).alias("uid"))


def changed_links(links: DataFrame, previous_links: DataFrame, master: DataFrame,
                  previous_master: DataFrame | None = None) -> DataFrame:
    """(source_id, uid) of links added, removed or re-pointed, and of links to
    masters that appeared or disappeared."""
    cols = ["id", "patient_id", "source_id", "uid"]
    now, before = links.select(*cols), previous_links.select(*cols)
    diff = now.exceptAll(before).unionByName(before.exceptAll(now))
    out = diff.select("source_id", "uid")
    if previous_master is not None:
        m_now, m_before = master.select("id"), previous_master.select("id")
        moved = m_now.exceptAll(m_before).unionByName(m_before.exceptAll(m_now)).withColumnRenamed("id", "patient_id")
        out = out.unionByName(links.join(moved, "patient_id", "left_semi").select("source_id", "uid"))
    return out.where(F.col("uid").isNotNull()).distinct()


def dirty_pairs(master: DataFrame, links: DataFrame, views: ViewCatalog, sources: list[Source], edges: list[Edge],
                config: MetadataConfig, deltas: dict[str, DataFrame], previous_links: DataFrame | None = None,
                previous_master: DataFrame | None = None) -> DataFrame:
    """The distinct (source_id, uid) whose metadata may have changed.  Without
    ``previous_links``, links and master are taken to be the same as before."""
    changes = [links.where(F.lit(False)).select("source_id", "uid")]
    if previous_links is not None:
        changes.append(changed_links(links, previous_links, master, previous_master))
    by_id = {s.id: s for s in sources}
    for sid in config.source_ids():
        if sid in by_id:
            d = dirty_root_uids(views, by_id[sid], edges, deltas)
            if d is not None:
                changes.append(d)
    return reduce(DataFrame.unionByName, changes).distinct()


def metadata_refresh(previous: DataFrame, master: DataFrame, links: DataFrame, views: ViewCatalog,
                     sources: list[Source], edges: list[Edge], config: MetadataConfig,
                     deltas: dict[str, DataFrame], previous_links: DataFrame | None = None,
                     previous_master: DataFrame | None = None) -> DataFrame:
    """Replace the rows of dirty (source, uid) pairs in ``previous`` with a
    recomputation over the current inputs."""
    dirty = dirty_pairs(master, links, views, sources, edges, config, deltas, previous_links, previous_master)
    cols = previous.columns
    kept = previous.join(dirty, ["source_id", "uid"], "left_anti").select(*cols)
    fresh = per_source_rows(master, links, views, sources, edges, config, only=dirty)
    return kept.unionByName(fresh.select(*cols))

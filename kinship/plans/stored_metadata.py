"""The per-source metadata table as a stored table that refreshes keep current.

A refresh continues from what the last one stored: its rows, and what it had seen of
the inputs.  Rows delivered since are told by their load time.  A checksum over the
older rows tells whether those are still the same; if not, all rows of that table
count as new.  Only (source, uid) pairs with changed inputs are calculated again,
and only the buckets that hold their masters are written.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.config import Edge, MetadataConfig, Source
from kinship.plans.metadata_refresh import dirty_pairs, per_source_rows
from kinship.session import complete_tables, cut_lineage
from kinship.sources.buckets import BucketedTable
from kinship.sources.catalog import ViewCatalog

_SEEN = "table string, until timestamp_ntz, n long, checksum decimal(38, 0)"
_LINK_KEYS = ("id", "patient_id", "source_id", "uid")


def _load_times(views: ViewCatalog, sources: list[Source], edges: list[Edge]) -> dict[str, str]:
    """Per table behind the join graphs, the column that tells when a row came."""
    roots = {s.root_view_name: s.last_modified_ts_field for s in sources}
    out = {}
    for view in [*roots, *[e.fk_view for e in edges]]:
        d = views.defs.get(view)
        if d:
            out[d.table] = d.load_ts if d.versioned else roots.get(view)
    return out


def _seen(rows: DataFrame, table: str, loaded: str, until: object, used: set[str]) -> tuple:
    """Number and checksum of the rows loaded up to ``until`` (rows without a
    time included), over the columns that metadata depends on."""
    old = rows if until is None else rows.where(F.col(loaded).isNull() | (F.col(loaded) <= F.lit(until)))
    hashed = F.xxhash64(*sorted(c for c in rows.columns if c in used)).cast("decimal(38, 0)")
    return table, *old.agg(F.max(loaded), F.count(F.lit(1)), F.coalesce(F.sum(hashed), F.lit(0).cast("decimal(38, 0)"))).first()


def refresh_stored_metadata(folder: str, master: DataFrame, links: DataFrame, views: ViewCatalog, sources: list[Source],
                            edges: list[Edge], config: MetadataConfig, buckets: int | None = None) -> DataFrame:
    """Bring the metadata stored in ``folder`` up to date and return it: one row
    per (source_id, patient_id, uid), equal to a full rebuild.  The first call
    builds it."""
    spark = views.tables.spark
    store = BucketedTable(spark, f"{folder}/per-source", "patient_id", buckets)
    words = {w for text in [*[c.calculation for c in config.calcs], *[s.uid_field for s in sources]] for w in re.findall(r"\w+", text)}
    used = words | {c for e in edges for c in (e.pk_column, e.fk_column)}
    used |= {c for d in views.defs.values() for c in (d.key, d.load_ts, d.business_ts)}
    loaded = _load_times(views, sources, edges)

    before = complete_tables(spark, f"{folder}/inputs-*/complete")
    last = before[-1].rpartition("/")[0] if before and store.exists() else None
    seen, deltas = [], {}
    known = {r["table"]: r for r in spark.read.schema(_SEEN).parquet(f"{last}/seen").collect()} if last else {}
    for table, column in loaded.items():
        rows, then = views.tables.table(table), known.get(table)
        seen.append(_seen(rows, table, column, None, used))
        if then is None or then["until"] is None or _seen(rows, table, column, then["until"], used)[2:] != tuple(then)[2:]:
            deltas[table] = rows
        elif seen[-1][2] > then["n"]:
            deltas[table] = rows.where(F.col(column) > F.lit(then["until"]))

    if last is None:
        result = store.replace(per_source_rows(master, links, views, sources, edges, config))
    else:
        changes = dirty_pairs(master, links, views, sources, edges, config, deltas, spark.read.parquet(f"{last}/links"),
                              spark.read.parquet(f"{last}/masters"))
        dirty = cut_lineage(changes, "changed-pairs")
        fresh = cut_lineage(per_source_rows(master, links, views, sources, edges, config, only=dirty), "fresh-metadata")
        stored = store.read()
        moved = stored.join(dirty, ["source_id", "uid"], "left_semi").select("patient_id").union(fresh.select("patient_id"))
        touched = [r[0] for r in moved.select(store.bucket_of("patient_id")).distinct().collect()]
        kept = store.read(touched).join(dirty, ["source_id", "uid"], "left_anti").select(*fresh.columns)
        result = store.replace(kept.unionByName(fresh), touched)

    now = f"{folder}/inputs-{time.time_ns():020d}"
    links.select(*_LINK_KEYS).write.parquet(f"{now}/links")
    master.select("id").write.parquet(f"{now}/masters")
    spark.createDataFrame(seen, _SEEN).coalesce(1).write.parquet(f"{now}/seen")
    spark.range(1).write.parquet(f"{now}/complete")
    return result

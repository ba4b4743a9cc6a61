"""Mapping source rows onto canonical identity fields.

Each source names, in the registry, the root column behind every canonical
field.  Expressions are evaluated on the root view alone, before any join, so
an unqualified column can never bind to a column of another table.  Keys are
compared as text (``uid``) because sources number their records differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.config import IDENTITY_FIELDS, Source
from kinship.operators.snapshot import latest_snapshot
from kinship.sources.catalog import ViewCatalog

CANONICAL_COLUMNS: tuple[str, ...] = ("uid", "last_modified_ts") + IDENTITY_FIELDS

# The minimum-identity rule: a record is unmatchable when it has no identifier,
# misses a part of name + birth date + post code, and misses email or birth date.
DEFAULT_UNMATCHABLE = ("nhs_number IS NULL AND (first_name IS NULL OR last_name IS NULL OR dob IS NULL "
                       "OR post_code IS NULL) AND (email_address IS NULL OR dob IS NULL)")


def uid_text(col: Column) -> Column:
    """A source key as text; integral keys become decimal digits."""
    return col.cast("string")


def canonicalize(root: DataFrame, source: Source, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project root rows onto ``uid``, ``last_modified_ts`` and the identity fields.

    An unmapped field becomes a typed NULL.  ``keep`` root columns are carried
    alongside (used by the admission filter).
    """
    cols = [uid_text(F.expr(source.uid_field)).alias("uid"),
            F.expr(source.last_modified_ts_field).cast("timestamp_ntz").alias("last_modified_ts")]
    for name, dtype in source.fields:
        expr = source.field_map.get(name)
        cols.append((F.expr(expr) if expr else F.lit(None)).cast(dtype).alias(name))
    cols += [F.col(c) for c in keep]
    return root.select(*cols)


def unmatchable(source: Source | None = None) -> Column:
    """The source's unmatchable predicate over canonical names, NULL read as false."""
    logic = (source.unmatchable_logic if source is not None else None) or DEFAULT_UNMATCHABLE
    return F.coalesce(F.expr(logic), F.lit(False))


def drop_unmatchable(pool: DataFrame, source: Source | None = None) -> DataFrame:
    """Remove rows the unmatchable predicate marks TRUE; a NULL verdict keeps the row."""
    return pool.where(~unmatchable(source))


def source_filter(df: DataFrame, source: Source) -> DataFrame:
    """The source's admission filter (for new links only); no filter admits all."""
    return df.where(F.expr(source.root_table_filter)) if source.root_table_filter else df


def passes_filter(source: Source) -> Column:
    """Whether a root row passes the admission filter, NULL read as false."""
    if not source.root_table_filter:
        return F.lit(True)
    return F.coalesce(F.expr(source.root_table_filter), F.lit(False))


def source_records(views: ViewCatalog, source: Source, with_source_id: bool = True) -> DataFrame:
    """Current canonical records of a source: one row per non-null uid.

    The root view may hold several rows per key (an append-only feed); the
    newest by the source's timestamp wins, nulls lowest.  A root that is a
    current snapshot by that key is not ranked again.
    """
    recs = canonicalize(views.view(source.root_view_name), source).where(F.col("uid").isNotNull())
    if not views.is_unique_by(source.root_view_name, source.uid_field):
        recs = latest_snapshot(recs, ["uid"], ["last_modified_ts"])
    if with_source_id:
        recs = recs.select(F.lit(source.id).cast("bigint").alias("source_id"), "*")
    return recs


def all_source_records(views: ViewCatalog, sources: list[Source]) -> DataFrame:
    """Canonical records of every source, tagged with ``source_id``."""
    frames = [source_records(views, s) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def root_uid_rows(views: ViewCatalog, source: Source) -> DataFrame:
    """Every root row as (uid, ts, admitted): the input of link upkeep."""
    root = views.view(source.root_view_name)
    return root.select(uid_text(F.expr(source.uid_field)).alias("uid"),
                       F.expr(source.last_modified_ts_field).cast("timestamp_ntz").alias("ts"),
                       passes_filter(source).alias("admitted"))

"""Metadata jobs: build per-source tables, combine them and write them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.jobs.context import Domain, open_domain
from kinship.jobs.state import kept_folder
from kinship.operators import metadata as md
from kinship.plans.metadata_refresh import per_source_rows
from kinship.plans.stored_metadata import refresh_stored_metadata
from kinship.session import materialize, scratch_path
from kinship.sources.buckets import BucketedTable

PUBLISHED = "patient_metadata"


def build_metadata_tables(d: Domain, master: DataFrame, links: DataFrame, out_dir: str
                          ) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Write one rolled-up metadata table per source under ``out_dir`` and
    return the combined view over them with the per-source tables."""
    _, rollups = md.metadata_build(master, links, d.views, d.sources, d.edges, d.metadata)
    stored = {sid: materialize(df, f"{out_dir}/source_id={sid}") for sid, df in rollups.items()}
    return md.metadata_union(list(stored.values()), d.metadata.field_names()), stored


def metadata_build(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-master treatment metadata from each source's join graph, rolled up
    per source and combined by a distinct union.

    The combined table is published: ``published_metadata`` reads the newest one,
    and SQL in this session knows it as ``patient_metadata``."""
    d = open_domain(spark, tables_dir)
    combined, _ = build_metadata_tables(d, d.master, d.links, scratch_path(spark, "metadata"))
    published = BucketedTable(spark, _published(spark, tables_dir, state_dir), "patient_id").replace(combined)
    published.createOrReplaceTempView(PUBLISHED)
    return published


def _published(spark: SparkSession, tables_dir: str, state_dir: str | None) -> str:
    return kept_folder(spark, "metadata", PUBLISHED, tables_dir, state_dir)


def published_metadata(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The combined metadata that the newest ``metadata_build`` published."""
    return BucketedTable(spark, _published(spark, tables_dir, state_dir), "patient_id").read()


def metadata_refresh(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored per-source metadata, brought up to date: only masters with
    changed inputs are calculated again, and only their part is written."""
    d = open_domain(spark, tables_dir)
    return refresh_domain_metadata(d, kept_folder(spark, "metadata", "refreshed", tables_dir, state_dir))


def refresh_domain_metadata(d: Domain, folder: str) -> DataFrame:
    """``metadata_refresh`` of an opened domain with its state in ``folder``."""
    return refresh_stored_metadata(folder, d.master, d.links, d.views, d.sources, d.edges, d.metadata)


def metadata_write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masters with configured metadata fields taken from the highest-priority
    source that has metadata for them; the updated master is written out."""
    d = open_domain(spark, tables_dir)
    _, rollups = md.metadata_build(d.master, d.links, d.views, d.sources, d.edges, d.metadata)
    updated = md.metadata_apply(d.master, rollups, d.sources, d.metadata.field_names())
    return materialize(updated, scratch_path(spark, "master"))


def metadata_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the per-source metadata table, one row per
    (source_id, patient_id, uid); the target an incremental refresh must equal."""
    d = open_domain(spark, tables_dir)
    return per_source_rows(d.master, d.links, d.views, d.sources, d.edges, d.metadata)


def source_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of each source's join graph: joined-row count and calculations
    over all its linked records, without entity keys."""
    d = open_domain(spark, tables_dir)
    fields = d.metadata.field_names()
    frames = []
    for sid in d.metadata.source_ids():
        source = d.source(sid)
        spine = md.entity_spine(d.master, d.links, d.views, source)
        t = md.source_totals(spine, d.views, source, d.edges, d.metadata.calcs_for(sid))
        frames.append(t.select("source_id", F.col("joined_rows").cast("bigint"),
                               *[F.col(f) if f in t.columns else F.lit(None).cast("date").alias(f) for f in fields]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def source_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count mode of the join graph: per (source, master, uid), the number of
    joined rows and a non-distinct count of each edge's child key (named
    ``view$column``), for checking how far joins fan out before trusting
    aggregates over them."""
    d = open_domain(spark, tables_dir)
    frames = []
    for sid in d.metadata.source_ids():
        source = d.source(sid)
        counts = md.source_counts(md.entity_spine(d.master, d.links, d.views, source), d.views, source, d.edges)
        edge_cols = [c for c in counts.columns if "$" in c]
        frames.append(counts.select(
            F.lit(sid).cast("bigint").alias("source_id"), "patient_id", "uid",
            F.col("joined_rows").cast("bigint"),
            F.to_json(F.map_from_arrays(F.array(*[F.lit(c) for c in edge_cols]),
                                        F.array(*[F.col(f"`{c}`") for c in edge_cols])) if edge_cols
                      else F.create_map()).alias("edge_counts")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

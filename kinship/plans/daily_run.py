"""The daily run of a domain and the first load.

A run refreshes links for every source, resolves enabled sources in priority
order, builds metadata from the join graphs and writes it back onto the
golden records.  Links and master are written as new tables under the run's
output folder, so a rerun never overwrites the inputs it read and the next
run reads the saved tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.config import Edge, MetadataConfig, Source
from kinship.operators import metadata as md
from kinship.operators.layers import LayeredTable
from kinship.operators.links import LINK_COLUMNS, link_changes
from kinship.operators.master import empty_master
from kinship.operators.matching import MatchRule
from kinship.plans.metadata_refresh import metadata_refresh, per_source_rows, stored_rollups
from kinship.plans.resolve import resolve_domain
from kinship.session import materialize
from kinship.sources.catalog import ViewCatalog


@dataclass
class RunResult:
    master: DataFrame
    links: DataFrame
    metadata: DataFrame | None


def empty_links(spark) -> DataFrame:
    return spark.createDataFrame([], "id bigint, patient_id bigint, source_id bigint, uid string, "
                                     "last_modified_ts timestamp_ntz, last_modified_by string")


def run_domain(views: ViewCatalog, sources: list[Source], master: DataFrame, links: DataFrame,
               rules: tuple[MatchRule, ...], out_dir: str, edges: list[Edge] | None = None,
               metadata: MetadataConfig | None = None, stage_touched: bool = False,
               previous_metadata: DataFrame | None = None, deltas: dict[str, DataFrame] | None = None,
               entity: str = "patient") -> RunResult:
    """One full run: link upkeep, resolution, metadata build and write-back.

    With ``stage_touched`` every link whose time link upkeep advanced is
    staged, besides those newer than the source's watermark.

    The per-(source, master, uid) metadata table is saved under
    ``out_dir/metadata_per_uid``.  Given the previous run's table and the rows
    that landed since (``deltas``, by table name), only pairs whose inputs
    changed are recomputed; the result equals a full rebuild.

    Links and master are saved as ``<entity>_link`` and ``<entity>_master``; until
    then only their changed rows are written."""
    master_before = master
    links_before = links.select(*LINK_COLUMNS)
    refreshed = LayeredTable(links_before).with_changes(link_changes(links_before, views, sources), "refreshed-links")
    touched = refreshed.layers[-1].select("id") if stage_touched else None
    master, links = resolve_domain(views, sources, master_before, refreshed, rules, touched)
    # Metadata reads the links once per source: from the saved table, not by joining their changes again.
    links = materialize(links, f"{out_dir}/{entity}_link")
    combined = None
    if edges is not None and metadata is not None and metadata.calcs:
        if previous_metadata is not None and deltas is not None:
            per_uid = metadata_refresh(previous_metadata, master, links, views, sources, edges, metadata, deltas,
                                       previous_links=links_before, previous_master=master_before)
        else:
            per_uid = per_source_rows(master, links, views, sources, edges, metadata)
        per_uid = materialize(per_uid, f"{out_dir}/metadata_per_uid")
        rollups = {sid: materialize(df, f"{out_dir}/metadata/source_id={sid}")
                   for sid, df in stored_rollups(per_uid, sources, metadata).items()}
        combined = md.metadata_union(list(rollups.values()), metadata.field_names())
        master = md.metadata_apply(master, rollups, sources, metadata.field_names())
    master = materialize(master, f"{out_dir}/{entity}_master")
    return RunResult(master, links, combined)


def first_load(views: ViewCatalog, sources: list[Source], rules: tuple[MatchRule, ...], out_dir: str) -> RunResult:
    """Resolve every source from an empty crosswalk and master."""
    spark = views.tables.spark
    return run_domain(views, sources, empty_master(spark), empty_links(spark), rules, out_dir)


def with_link_counts(master: DataFrame, links: DataFrame) -> DataFrame:
    """Masters with the number of links pointing at each."""
    counts = (links.where(F.col("patient_id").isNotNull()).groupBy(F.col("patient_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("links")))
    return master.join(counts, "id", "left").withColumn("links", F.coalesce("links", F.lit(0)).cast("bigint"))

"""Per-entity metadata from configured join graphs and aggregates.

For each source with calculations:

1. the *spine* joins the source's assigned links (whose master exists) to its
   root rows on ``uid = root key as text``; links of other sources never join;
2. the *join graph* left-joins each configured edge's child view in edge
   order, each child aliased by its view name (or the edge's alias), the root
   aliased ``root``, so configured expressions such as
   ``MIN(current_appointment.actual_date)`` resolve by qualifier;
3. calculations are evaluated per (master, uid), then rolled up per master by
   each field's aggregation method;
4. sources are combined by a distinct union (a field a source lacks is NULL).

Plans: minimums, maximums and counts are combined from the leaves of the graph
to its root (``join_tree``), so each view is read once and joins never multiply
rows.  Other calculations need the joined rows: there each edge runs as an inner
join that AQE may split plus the unmatched parents (``skew_safe_left_join``), as
its child side can hold a hot key.  Keys are compared without a cast when
both sides share an integral or string type, and as text otherwise.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinship.config import Edge, MetadataConfig, Source
from kinship.operators import join_tree as tree
from kinship.operators.joins import comparable_keys, skew_safe_left_join
from kinship.operators.master import MASTER_SCHEMA
from kinship.sources.catalog import ViewCatalog

ENTITY = "_entity_id"
UID = "_uid"
SOURCE = "_source_id"
ROOT_ALIAS = "root"


def entity_spine(master: DataFrame, links: DataFrame, views: ViewCatalog, source: Source) -> DataFrame:
    """Assigned links of ``source`` whose master exists, joined to the source's
    root rows (aliased ``root``) on uid = root key as text."""
    masters = master.select(F.col("id").alias(ENTITY))
    spine = (links.where((F.col("source_id") == F.lit(source.id)) & F.col("patient_id").isNotNull()
                         & F.col("uid").isNotNull())
             .select(F.col("patient_id").alias(ENTITY), F.col("uid").alias(UID), F.col("source_id").alias(SOURCE))
             .join(masters, ENTITY, "left_semi"))
    root = views.view(source.root_view_name).alias(ROOT_ALIAS)
    return spine.join(root, F.col(UID) == F.expr(f"{ROOT_ALIAS}.{source.uid_field}").cast("string"))


def join_graph(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge]) -> DataFrame:
    """Left-join each edge's child view in edge order; edges into the root are
    skipped (the root is already joined)."""
    out = spine
    names = {source.root_view_name: ROOT_ALIAS}
    types = {ROOT_ALIAS: {f.name: f.dataType for f in views.view(source.root_view_name).schema.fields}}
    for e in sorted([e for e in edges if e.source_id == source.id], key=lambda e: (e.sort_order, e.id)):
        if e.fk_view == source.root_view_name:
            continue
        parent = names.get(e.pk_view, e.pk_view)
        child_name = e.child_name
        child = views.view(e.fk_view)
        ctypes = {f.name: f.dataType for f in child.schema.fields}
        child_key, parent_key = comparable_keys(F.col(f"{child_name}.{e.fk_column}"), ctypes[e.fk_column],
                                          F.col(f"{parent}.{e.pk_column}"), types[parent][e.pk_column])
        out = skew_safe_left_join(out, child.alias(child_name), parent_key, child_key)
        names[e.fk_view] = child_name
        types[child_name] = ctypes
    return out


def _field_type(name: str) -> str | None:
    return dict(MASTER_SCHEMA).get(name)


def _is_aggregate(joined: DataFrame, calculation: str) -> bool:
    """Whether a calculation sums up rows: only then has it a value for no rows
    at all.  Spark answers this without reading any."""
    return not joined.where(F.lit(False)).select(F.expr(calculation)).isEmpty()


def _is_root_column(calculation: str, root: DataFrame) -> bool:
    """Whether a calculation is a plain expression over the root view's columns."""
    if not re.search(rf"(?<![\w.]){ROOT_ALIAS}\s*\.", calculation, re.IGNORECASE):
        return False
    try:
        return not _is_aggregate(root.alias(ROOT_ALIAS), calculation)
    except AnalysisException:
        return False


def calculate(joined: DataFrame, keys: list[str], calcs: list, count_as: str | None = None) -> DataFrame:
    """Every configured calculation per ``keys``; ``count_as`` names a count of
    the joined rows.

    A calculation without an aggregate (a plain column) becomes a further
    grouping key: a group has one row for each of its values."""
    plain, aggregates = [], [F.count(F.lit(1)).alias(count_as)] if count_as else []
    for fld, calc in calcs:
        expr = F.expr(calc.calculation)
        dtype = _field_type(fld.field_name)
        column = (expr.cast(dtype) if dtype else expr).alias(fld.field_name)
        (aggregates if _is_aggregate(joined, calc.calculation) else plain).append(column)
    names = keys + ([count_as] if count_as else []) + [fld.field_name for fld, _ in calcs]
    if not aggregates:
        return joined.select(*keys, *plain).distinct().select(*names)
    return joined.groupBy(*keys, *plain).agg(*aggregates).select(*names)


def evaluate(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge], keys: list[str], calcs: list,
             count_as: str | None = None) -> DataFrame:
    """``calculate`` over the source's join graph.

    Minimums, maximums, counts and plain root columns are combined along the
    join tree; any other calculation is evaluated over the joined rows."""
    graph = tree.join_tree(spine, views, source, edges)
    measures, plain = {}, {}
    for fld, calc in calcs if graph else []:
        found = tree.measure(calc.calculation, graph)
        if found:
            measures[fld.field_name] = found
        elif _is_root_column(calc.calculation, views.view(source.root_view_name)):
            plain[fld.field_name] = F.expr(calc.calculation)
    if graph is None or len(measures) + len(plain) < len(calcs):
        return calculate(join_graph(spine, views, source, edges), keys, calcs, count_as)
    grouped = tree.aggregate(graph, [*map(F.col, keys), *[c.alias(name) for name, c in plain.items()]], measures, count_as)
    typed = [F.col(f.field_name).cast(_field_type(f.field_name) or grouped.schema[f.field_name].dataType).alias(f.field_name)
             for f, _ in calcs]
    return grouped.select(*keys, *([count_as] if count_as else []), *typed)


def source_metadata(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge], calcs: list) -> DataFrame:
    """Each configured calculation per (master, uid)."""
    return evaluate(spine, views, source, edges, [ENTITY, UID], calcs)


def source_counts(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge]) -> DataFrame:
    """Per (master, uid), a non-distinct count of each edge's child key over
    the joined rows, named ``view$column``."""
    graph = tree.join_tree(spine, views, source, edges)
    joined = [e for e in edges if e.source_id == source.id and e.fk_view != source.root_view_name]
    keys = [F.col(ENTITY).alias("patient_id"), F.col(UID).alias("uid")]
    if graph is None:
        counts = [F.count(F.col(f"{e.child_name}.{e.fk_column}")).alias(f"{e.fk_view}${e.fk_column}") for e in joined]
        return join_graph(spine, views, source, edges).groupBy(*keys).agg(*counts, F.count(F.lit(1)).alias("joined_rows"))
    return tree.aggregate(graph, keys, {f"{e.fk_view}${e.fk_column}": tree.Measure(
        e.child_name, "COUNT", F.col(f"{e.child_name}.{e.fk_column}")) for e in joined}, "joined_rows")


def source_totals(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge], calcs: list) -> DataFrame:
    """Preview: the calculations and the joined-row count over a whole source."""
    totals = evaluate(spine, views, source, edges, [], calcs, "joined_rows")
    return totals.select(F.lit(source.id).cast("bigint").alias("source_id"), "*")


def metadata_rollup(per_uid: DataFrame, calcs: list) -> DataFrame:
    """Per master, roll each field up across the master's uids by its method."""
    aggs = [F.call_function(fld.aggregation_method.lower(), F.col(fld.field_name)).alias(fld.field_name)
            for fld, _ in calcs]
    return per_uid.groupBy(F.col(ENTITY).alias("patient_id")).agg(*aggs)


def metadata_union(rollups: list[DataFrame], fields: list[str]) -> DataFrame:
    """Distinct union by name; fields a source lacks are NULL."""
    conformed = []
    for r in rollups:
        cols = [F.col("patient_id")]
        for f in fields:
            dtype = _field_type(f) or "string"
            cols.append(F.col(f) if f in r.columns else F.lit(None).cast(dtype).alias(f))
        conformed.append(r.select(*cols))
    out = conformed[0]
    for r in conformed[1:]:
        out = out.unionByName(r)
    return out.distinct()


def per_source_metadata(master: DataFrame, links: DataFrame, views: ViewCatalog, sources: list[Source],
                        edges: list[Edge], config: MetadataConfig) -> dict[int, DataFrame]:
    """Per source with calculations (enabled or not): metadata per (master, uid)."""
    by_id = {s.id: s for s in sources}
    out = {}
    for sid in config.source_ids():
        source = by_id.get(sid)
        calcs = config.calcs_for(sid)
        if source is None or not calcs:
            continue
        out[sid] = source_metadata(entity_spine(master, links, views, source), views, source, edges, calcs)
    return out


def metadata_build(master: DataFrame, links: DataFrame, views: ViewCatalog, sources: list[Source],
                   edges: list[Edge], config: MetadataConfig) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Combined metadata view and the per-source rollups it unions."""
    per_uid = per_source_metadata(master, links, views, sources, edges, config)
    rollups = {sid: metadata_rollup(df, config.calcs_for(sid)) for sid, df in per_uid.items()}
    return metadata_union(list(rollups.values()), config.field_names()), rollups


def metadata_apply(master: DataFrame, rollups: dict[int, DataFrame], sources: list[Source],
                   fields: list[str], methods: dict[str, str] | None = None) -> DataFrame:
    """Overwrite the configured fields on masters that have metadata, taking
    the whole row of the highest-priority source that has one (even NULLs);
    other masters and columns are unchanged.

    With ``methods`` (field -> aggregation method) each field is instead
    re-aggregated across all sources' rows by its own method, so a later
    treatment date from a lower-priority source is not lost."""
    prio = {s.id: (s.priority, s.id) for s in sources}
    frames = []
    for sid, df in rollups.items():
        p, i = prio.get(sid, (1 << 30, sid))
        cols = [F.col("patient_id"), F.lit(p).cast("bigint").alias("_prio"), F.lit(i).cast("bigint").alias("_sid")]
        for f in fields:
            dtype = _field_type(f) or "string"
            cols.append(F.col(f).cast(dtype).alias(f) if f in df.columns else F.lit(None).cast(dtype).alias(f))
        frames.append(df.select(*cols))
    allrows = frames[0]
    for f in frames[1:]:
        allrows = allrows.unionByName(f)
    if methods:
        best = allrows.groupBy(F.col("patient_id").alias("id")).agg(
            F.lit(True).alias("_has"),
            *[F.call_function(methods[f].lower(), F.col(f)).alias(f"_m_{f}") for f in fields])
    else:
        # Highest priority per master without a window: min over a struct led by the priority.
        best = allrows.groupBy("patient_id").agg(
            F.min(F.struct("_prio", "_sid", *fields)).alias("_best"))
        best = best.select(F.col("patient_id").alias("id"), F.lit(True).alias("_has"),
                           *[F.col(f"_best.{f}").alias(f"_m_{f}") for f in fields])
    joined = master.join(best, "id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(*[F.when(has, F.col(f"_m_{c}")).otherwise(F.col(c)).alias(c) if c in fields else F.col(c)
                           for c in master.columns])

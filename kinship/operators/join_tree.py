"""Aggregates over a join graph without building its rows.

Left-joining a patient's appointments and then their assessments multiplies rows
only to fold them again.  Minimum, maximum and count can be combined on the way
instead: each view is reduced to one row per join key, from the leaves up, and
joined to its parent one-to-one.  Beside its measures a branch carries how many
rows it would have had, so that counts come out as over the joined rows.

Every view is read once, a hot join key (a walk-in placeholder patient) is one row
after partial aggregation, and branches that nothing is measured in are left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.config import Edge, Source
from kinship.operators.joins import comparable_keys
from kinship.sources.catalog import ViewCatalog

ROOT = "root"
_CALL = re.compile(r"\s*(MIN|MAX|COUNT)\s*\((.*)\)\s*", re.IGNORECASE | re.DOTALL)


@dataclass(frozen=True)
class Measure:
    """An aggregate over the rows of one view."""

    view: str
    kind: str  # MIN, MAX or COUNT
    value: Column


@dataclass
class Branch:
    """A view of the graph, the column its parent finds it by, and its own branches."""

    name: str
    rows: DataFrame
    key: Column | None = None
    parent_key: Column | None = None
    branches: list[Branch] = field(default_factory=list)

    def holds(self, measures: dict[str, Measure]) -> bool:
        return any(m.view == self.name for m in measures.values()) or any(b.holds(measures) for b in self.branches)


def join_tree(spine: DataFrame, views: ViewCatalog, source: Source, edges: list[Edge]) -> Branch | None:
    """The source's edges as a tree over ``spine``, which has the root's rows;
    None if a view is joined twice under one name."""
    nodes = {ROOT: Branch(ROOT, spine)}
    names, schemas = {source.root_view_name: ROOT}, {ROOT: views.view(source.root_view_name).schema}
    for e in sorted([e for e in edges if e.source_id == source.id], key=lambda e: (e.sort_order, e.id)):
        if e.fk_view == source.root_view_name:
            continue
        parent, child = names.get(e.pk_view, e.pk_view), e.child_name
        if child in nodes or parent not in nodes:
            return None
        view = views.view(e.fk_view)
        key, parent_key = comparable_keys(F.col(f"{child}.{e.fk_column}"), view.schema[e.fk_column].dataType,
                                          F.col(f"{parent}.{e.pk_column}"), schemas[parent][e.pk_column].dataType)
        nodes[child] = Branch(child, view.alias(child), key, parent_key)
        nodes[parent].branches.append(nodes[child])
        names[e.fk_view], schemas[child] = child, view.schema
    return nodes[ROOT]


def measure(calculation: str, tree: Branch) -> Measure | None:
    """A configured calculation as a measure of one view, if it is the minimum,
    maximum or count of an expression over that view's columns alone."""
    call = _CALL.fullmatch(calculation)
    if not call:
        return None
    depth = 0
    for c in call[2]:
        depth += {"(": 1, ")": -1}.get(c, 0)
        if depth < 0:
            return None

    def names(branch: Branch) -> list[str]:
        return [branch.name, *[n for b in branch.branches for n in names(b)]]

    used = [n for n in names(tree) if re.search(rf"(?<![\w.])`?{re.escape(n)}`?\s*\.", call[2], re.IGNORECASE)]
    if len(used) != 1 or re.match(r"\s*DISTINCT\b", call[2], re.IGNORECASE):
        return None
    return Measure(used[0], call[1].upper(), F.expr(call[2]))


def _folded(kind: str, value: Column) -> Column:
    """One column for a group of rows that each stand for some joined rows."""
    return {"MIN": F.min, "MAX": F.max, "COUNT": F.sum}[kind](value)


def _joined(branch: Branch, measures: dict[str, Measure], counted: bool) -> tuple[DataFrame, dict[str, Column], Column]:
    """The branch's rows with each measure's value per row, and how many joined
    rows each stands for."""
    rows, values, sizes = branch.rows, {}, {}
    for b in branch.branches:
        if not counted and not b.holds(measures):
            continue
        inner, found, size = _joined(b, measures, counted)
        own = lambda name: f"_{b.name}_{name}"
        folded = (inner.where(b.key.isNotNull()).groupBy(b.key.alias(own("key")))
                  .agg(F.sum(size).alias(own("size")), *[_folded(measures[m].kind, v).alias(own(m)) for m, v in found.items()]))
        rows = rows.join(folded, b.parent_key == F.col(own("key")), "left")
        sizes[b.name] = F.coalesce(F.col(own("size")), F.lit(1))
        values |= {m: (b.name, F.col(own(m))) for m in found}
    product = lambda but: reduce(Column.__mul__, [s for name, s in sizes.items() if name != but], F.lit(1).cast("long"))
    out = {m: F.coalesce(v, F.lit(0)) * product(name) if measures[m].kind == "COUNT" else v for m, (name, v) in values.items()}
    for m, own_measure in measures.items():
        if own_measure.view == branch.name:
            value = own_measure.value
            out[m] = F.when(value.isNotNull(), product(None)).otherwise(0) if own_measure.kind == "COUNT" else value
    return rows, out, product(None)


def aggregate(tree: Branch, keys: list[Column], measures: dict[str, Measure], count_as: str | None = None) -> DataFrame:
    """``keys`` (columns of the spine) with every measure over the graph's rows;
    ``count_as`` names a count of those rows."""
    counted = count_as is not None or any(m.kind == "COUNT" for m in measures.values())
    rows, values, size = _joined(tree, measures, counted)
    zero_if_none = lambda kind, c: F.coalesce(c, F.lit(0)) if kind == "COUNT" else c
    columns = [zero_if_none(measures[m].kind, _folded(measures[m].kind, values[m])).alias(m) for m in measures]
    if count_as:
        columns.append(F.coalesce(F.sum(size), F.lit(0)).alias(count_as))
    return rows.groupBy(*keys).agg(*columns) if columns else rows.select(*keys).distinct()

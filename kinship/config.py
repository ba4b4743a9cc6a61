"""Domain configuration: sources, join edges, metadata fields and calculations.

Configuration tables are small and fixed in size (a handful of rows per
domain), so they are read once on the Spark driver into frozen dataclasses.
Row data never passes through the driver.  Expressions held in configuration
(admission filters, unmatchable predicates, field mappings and metadata
calculations) are trusted Spark SQL and are evaluated with ``F.expr``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Canonical identity fields of people, with their Spark types; a domain may name its own.
CANONICAL_FIELDS: tuple[tuple[str, str], ...] = (
    ("nhs_number", "bigint"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("dob", "date"),
    ("post_code", "string"),
    ("email_address", "string"),
)
IDENTITY_FIELDS: tuple[str, ...] = tuple(name for name, _ in CANONICAL_FIELDS)


@dataclass(frozen=True)
class Source:
    """One row of the source registry."""

    id: int
    name: str
    enabled: bool
    priority: int
    root_table_name: str
    root_view_name: str
    uid_field: str
    last_modified_ts_field: str
    field_map: dict = field(default_factory=dict)  # canonical name -> root column expression or None
    root_table_filter: str | None = None
    unmatchable_logic: str | None = None
    root_table_schema: str | None = None
    fields: tuple[tuple[str, str], ...] = CANONICAL_FIELDS

    @property
    def author(self) -> str:
        """Stamp written on links and masters that this source's resolution changes."""
        return f"resolve:{self.name}"


@dataclass(frozen=True)
class Edge:
    """A parent-to-child join edge of a source's metadata graph.

    The child view ``fk_view`` is left-joined on ``fk_view.fk_column =
    pk_view.pk_column``; ``alias`` (when set) renames the child in expressions.
    """

    id: int
    source_id: int
    pk_view: str
    pk_column: str
    fk_view: str
    fk_column: str
    sort_order: int
    alias: str | None = None
    domain_id: int | None = None

    @property
    def child_name(self) -> str:
        return self.alias or self.fk_view


@dataclass(frozen=True)
class MetadataField:
    id: int
    field_name: str
    aggregation_method: str
    domain_id: int | None = None


@dataclass(frozen=True)
class MetadataCalc:
    id: int
    metadata_field_id: int
    source_id: int
    calculation: str


@dataclass(frozen=True)
class MetadataConfig:
    fields: tuple[MetadataField, ...]
    calcs: tuple[MetadataCalc, ...]

    def field_by_id(self) -> dict[int, MetadataField]:
        return {f.id: f for f in self.fields}

    def calcs_for(self, source_id: int) -> list[tuple[MetadataField, MetadataCalc]]:
        by_id = self.field_by_id()
        return [(by_id[c.metadata_field_id], c) for c in sorted(self.calcs, key=lambda c: c.id)
                if c.source_id == source_id and c.metadata_field_id in by_id]

    def source_ids(self) -> list[int]:
        return sorted({c.source_id for c in self.calcs})

    def field_names(self) -> list[str]:
        return [f.field_name for f in sorted(self.fields, key=lambda f: f.id)]


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def load_sources(registry: DataFrame) -> list[Source]:
    """Read the registry into ``Source`` objects, ordered by priority then id."""
    out = []
    for r in _rows(registry):
        fmap = {name: r.get(f"{name}_field") for name, _ in CANONICAL_FIELDS}
        out.append(Source(
            id=int(r["id"]), name=r.get("name") or f"source_{r['id']}",
            enabled=bool(r.get("enabled")), priority=int(r["priority"]) if r.get("priority") is not None else 1 << 30,
            root_table_name=r.get("root_table_name"), root_view_name=r.get("root_view_name") or r.get("root_table_name"),
            uid_field=r.get("uid_field"), last_modified_ts_field=r.get("last_modified_ts_field"),
            field_map=fmap, root_table_filter=r.get("root_table_filter"),
            unmatchable_logic=r.get("unmatchable_logic"), root_table_schema=r.get("root_table_schema"),
        ))
    return sorted(out, key=lambda s: (s.priority, s.id))


def load_edges(table_links: DataFrame) -> list[Edge]:
    out = [Edge(id=int(r["id"]), source_id=int(r["source_id"]), pk_view=r["pk_view_name"],
                pk_column=r["pk_column_name"], fk_view=r["fk_view_name"], fk_column=r["fk_column_name"],
                sort_order=int(r["sort_order"]) if r.get("sort_order") is not None else 0,
                alias=r.get("alias"), domain_id=r.get("domain_id"))
           for r in _rows(table_links)]
    return sorted(out, key=lambda e: (e.sort_order, e.id))


def load_metadata_config(fields: DataFrame, calcs: DataFrame) -> MetadataConfig:
    f = tuple(MetadataField(id=int(r["id"]), field_name=r["field_name"],
                            aggregation_method=(r["aggregation_method"] or "MAX").upper(),
                            domain_id=r.get("domain_id")) for r in _rows(fields))
    c = tuple(MetadataCalc(id=int(r["id"]), metadata_field_id=int(r["metadata_field_id"]),
                           source_id=int(r["source_id"]), calculation=r["calculation"]) for r in _rows(calcs))
    return MetadataConfig(fields=f, calcs=c)

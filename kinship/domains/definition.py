"""Domains defined by configuration: their fields, feeds and match rules.

A definition is a JSON file (``employee.json`` here is one) with

* ``fields``: the identity fields of the golden record and their types;
* ``sources``: per feed its table, key and time columns, its priority and the
  column or expression behind each field;
* ``rules``: the match rules in waterfall order.  Each names all identity
  fields: keys, fields that must be null to create a record, fields to carry.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinship.config import Source
from kinship.operators.matching import MatchRule
from kinship.sources.catalog import ViewDef

EMPLOYEE = Path(__file__).parent / "employee.json"


@dataclass(frozen=True)
class DomainDefinition:
    name: str
    fields: tuple[tuple[str, str], ...]
    sources: tuple[Source, ...]
    views: dict[str, ViewDef]
    rules: tuple[MatchRule, ...]

    def empty_master(self, spark: SparkSession) -> DataFrame:
        """The domain's golden-record table before its first run."""
        fields = ", ".join(f"{name} {dtype}" for name, dtype in self.fields)
        return spark.createDataFrame([], f"id bigint, {fields}, last_modified_ts timestamp_ntz, last_modified_by string")


def load_domain(path: str | Path) -> DomainDefinition:
    """Read a definition; a rule that leaves out an identity field is an error."""
    d = json.loads(Path(path).read_text())
    fields = tuple(d["fields"].items())
    sources, views = [], {}
    for number, s in enumerate(d["sources"], start=1):
        versions = s.get("load_ts_field")
        views[s["name"]] = ViewDef(s["table"], s["key"], versions is not None, versions or "", s["time"])
        sources.append(Source(
            id=number, name=s["name"], enabled=s.get("enabled", True), priority=s["priority"],
            root_table_name=s["table"], root_view_name=s["name"], uid_field=s["key"], last_modified_ts_field=s["time"],
            field_map=s["fields"], root_table_filter=s.get("filter"), unmatchable_logic=d["unmatchable"], fields=fields))
    rules = tuple(MatchRule(r["name"], tuple(r["keys"]), tuple(r.get("require_null", ())), tuple(r.get("carry", ())))
                  for r in d["rules"])
    for rule in rules:
        if set(rule.fields) != set(d["fields"]):
            raise ValueError(f"rule {rule.name} must name each of the fields {sorted(d['fields'])}")
    return DomainDefinition(d["name"], fields, tuple(sources), views, rules)

"""Exact-match identity rules, survivorship and creation of golden records.

All matching is plain equality on canonical fields: case-sensitive, untrimmed,
and NULL never matches.  A rule is data (``MatchRule``), so other domains can
supply their own list.

Every pass avoids the many-to-many join between records and masters that share
a key (placeholder emails or identifiers make such keys hot).  It runs two
many-to-one joins instead:

* records -> the lowest master id per key (which master a link points to);
* masters -> the newest record per key (what survives onto the master).

Both sides are reduced to one row per key before joining, with map-side
partial aggregation, so a key held by a third of all rows costs one row per
map task in the shuffle, not a product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinship.operators.snapshot import latest_snapshot


@dataclass(frozen=True)
class MatchRule:
    """An exact-match rule and its create step.

    ``keys`` must all be non-null and equal.  The create step admits records
    whose keys are all set and whose ``require_null`` fields are all null;
    the new master copies ``carry`` fields from the newest admitted record.
    """

    name: str
    keys: tuple[str, ...]
    require_null: tuple[str, ...]
    carry: tuple[str, ...]

    @property
    def fields(self) -> tuple[str, ...]:
        """Every identity field the rule speaks of."""
        return self.keys + self.require_null + self.carry

    def has_keys(self, prefix: str | None = None) -> Column:
        cond = F.lit(True)
        for k in self.keys:
            c = F.col(f"{prefix}.{k}") if prefix else F.col(k)
            cond = cond & c.isNotNull()
        return cond

    def admits_create(self) -> Column:
        cond = self.has_keys()
        for k in self.require_null:
            cond = cond & F.col(k).isNull()
        return cond


def candidates(records: DataFrame, master: DataFrame, rule: MatchRule,
               record_key: tuple[str, ...] = ("source_id", "uid")) -> DataFrame:
    """Per record with at least one master sharing the rule's key: the lowest
    master id and the number of such masters."""
    per_key = (master.where(rule.has_keys())
               .groupBy(*rule.keys).agg(F.min("id").alias("patient_id"), F.count(F.lit(1)).alias("candidate_count")))
    return (records.where(rule.has_keys()).select(*record_key, *rule.keys)
            .join(per_key, list(rule.keys))
            .select(*record_key, "patient_id", "candidate_count"))


def unmatched(records: DataFrame, master: DataFrame, rules: tuple[MatchRule, ...]) -> DataFrame:
    """Records that no master matches under any rule (anti-join per rule)."""
    out = records
    for rule in rules:
        keys = master.where(rule.has_keys()).select(*rule.keys).distinct()
        # NULL keys never equal, so records with a null key pass the anti-join.
        out = out.join(keys, list(rule.keys), "left_anti")
    return out


def create_masters(pool: DataFrame, rule: MatchRule, ts: str = "last_modified_ts",
                   tie: tuple[str, ...] = ("link_id",)) -> DataFrame:
    """One new golden record per distinct rule key among admitted records.

    Keys come from the group; ``carry`` fields and the timestamp come from the
    newest record (nulls lowest, then the lowest ``tie``); other identity
    fields are NULL.  ``winner`` holds the winning record's first tie column.
    """
    admitted = pool.where(rule.admits_create())
    top = latest_snapshot(admitted, list(rule.keys), [ts], tie_break=[t for t in tie if t in admitted.columns])
    cols = []
    for f in rule.fields:
        if f in rule.keys or f in rule.carry:
            cols.append(F.col(f))
        else:
            cols.append(F.lit(None).cast(pool.schema[f].dataType).alias(f))
    cols.append(F.col(ts).alias("last_modified_ts"))
    if tie and tie[0] in admitted.columns:
        cols.append(F.col(tie[0]).alias("winner"))
    return top.select(*cols)


def survivorship_updates(pool: DataFrame, master: DataFrame, rule: MatchRule,
                         tie: tuple[str, ...] = ("link_id",)) -> DataFrame:
    """For each master with matching records: the newest matching record's
    fields and timestamp (one row per master id)."""
    pk = pool.where(rule.has_keys())
    newest = latest_snapshot(pk, list(rule.keys), ["last_modified_ts"], tie_break=[t for t in tie if t in pk.columns])
    rec = newest.select(*rule.keys, *[F.col(f).alias(f"_r_{f}") for f in rule.fields],
                        F.col("last_modified_ts").alias("_r_ts"))
    return master.where(rule.has_keys()).select("id", *rule.keys).join(rec, list(rule.keys)).drop(*rule.keys)


def apply_survivorship(master: DataFrame, updates: DataFrame, author: str | Column,
                       dirty_col: str | None = None) -> DataFrame:
    """Apply survivorship: when the record is strictly newer than the master,
    each identity field becomes COALESCE(record, master) and the timestamp and
    author follow; otherwise the master is unchanged, NULL fields included."""
    return _survive(master.join(updates, "id", "left"), master.columns, author, dirty_col)


def _survive(joined: DataFrame, columns: list[str], author: str | Column, dirty_col: str | None) -> DataFrame:
    """Masters joined to their record's fields (``_r_<field>``, ``_r_ts``), with
    the record's values where it is strictly newer."""
    newer = F.coalesce(F.col("_r_ts") > F.col("last_modified_ts"), F.lit(False))
    author_col = author if isinstance(author, Column) else F.lit(author)
    fields = [c for c in columns if f"_r_{c}" in joined.columns]
    sets = {f: F.when(newer, F.coalesce(F.col(f"_r_{f}"), F.col(f))).otherwise(F.col(f)) for f in fields}
    sets["last_modified_ts"] = F.when(newer, F.col("_r_ts")).otherwise(F.col("last_modified_ts"))
    sets["last_modified_by"] = F.when(newer, author_col).otherwise(F.col("last_modified_by"))
    if dirty_col:
        sets[dirty_col] = F.col(dirty_col) | newer
    return joined.select(*[sets.get(c, F.col(c)).alias(c) for c in columns])


def survive_by_key(master: DataFrame, pool: DataFrame, rule: MatchRule, author: str | Column,
                   tie: tuple[str, ...] = ("link_id",), dirty_col: str | None = None) -> DataFrame:
    """Survivorship of one pass in a single join: each master left-joins the
    newest record sharing its rule key (NULL keys never match), then the
    record survives where it is strictly newer.  Equal to
    ``apply_survivorship(master, survivorship_updates(pool, master, rule))``
    without the second join on the master id."""
    pk = pool.where(rule.has_keys())
    newest = latest_snapshot(pk, list(rule.keys), ["last_modified_ts"], tie_break=[t for t in tie if t in pk.columns])
    rec = newest.select(*[F.col(k).alias(f"_k_{k}") for k in rule.keys],
                        *[F.col(f).alias(f"_r_{f}") for f in rule.fields], F.col("last_modified_ts").alias("_r_ts"))
    cond = None
    for k in rule.keys:
        c = F.col(k) == F.col(f"_k_{k}")
        cond = c if cond is None else cond & c
    return _survive(master.join(rec, cond, "left"), master.columns, author, dirty_col)

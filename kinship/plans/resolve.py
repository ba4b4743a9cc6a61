"""Identity resolution: the match/create waterfall per source, then per domain.

For one source the staged pool runs through phases.  Phase 0 runs every
rule's match pass; phase ``i`` first creates masters by rule ``i`` from what
is left, then re-runs rules ``i..k``.  A pass links records to the lowest
matching master id, lets the newest matching record survive onto each matched
master when it is strictly newer, and removes the matched records from the
pool.  Later passes see the master as earlier passes left it.

Scale design: a pass can only touch masters that share a rule key with some
pooled record (a master's keys change only after it matched, and new masters
come from the pool).  So the waterfall runs on that *working set* -- found
with one semi-join per rule against the full master -- plus the masters it
creates.  Each source leaves small tables of changed masters and links over the
tables it began with; whoever runs the resolution writes them in full, once.

Each pass writes one state table (open records and working-set masters)
partitioned by row kind, which cuts lineage; records it matched are written
once into its own folder and no later pass reads them.  The same write counts,
per rule, the open records and masters holding its keys and the records each
create step would admit, so passes and creates that cannot do anything are
skipped; a small semi-join confirms that a pass can match before it runs.  A
create step that creates nothing is still followed by its passes: masters that
earlier passes updated may match by then.
The pass folders are removed once the source's changes are written.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kinship.config import Source
from kinship.operators.ids import number_by_int_key
from kinship.operators.layers import LayeredTable
from kinship.operators.links import LINK_COLUMNS, stage_source
from kinship.operators.master import MASTER_DEFAULTS
from kinship.operators.matching import MatchRule, create_masters, survive_by_key
from kinship.session import remove_own_scratch, scratch_path
from kinship.sources.catalog import ViewCatalog

def identity_fields(rules: tuple[MatchRule, ...]) -> list[str]:
    """The identity fields of a domain: all that its match rules speak of."""
    return list(dict.fromkeys(f for rule in rules for f in rule.fields))


def work_columns(rules: tuple[MatchRule, ...]) -> list[str]:
    """Columns of a master that resolution reads and changes."""
    return ["id", *identity_fields(rules), "last_modified_ts", "last_modified_by"]


@dataclass
class SourceResolution:
    """What resolving one source changed."""

    changed_masters: DataFrame  # work_columns + "_new": masters created or updated
    assignments: DataFrame      # link_id, patient_id, last_modified_ts
    scratch: list[str]          # state folders written by the passes


def _state_columns(rules: tuple[MatchRule, ...]) -> list[str]:
    return ["_kind", "link_id", *work_columns(rules), "_dirty", "_new"]


def _working_set(pool: DataFrame, master: DataFrame, rules: tuple[MatchRule, ...]) -> DataFrame:
    """Masters that share at least one rule key with a pooled record."""
    ids = None
    for rule in rules:
        keys = pool.where(rule.has_keys()).select(*rule.keys).distinct()
        part = master.where(rule.has_keys()).join(keys, list(rule.keys), "left_semi").select("id")
        ids = part if ids is None else ids.unionByName(part)
    return master.join(ids.distinct(), "id", "left_semi").select(*work_columns(rules))


def _as_state(df: DataFrame, kind: str, rules: tuple[MatchRule, ...], **fixed) -> DataFrame:
    cols = []
    types = {"link_id": "bigint", "id": "bigint", "last_modified_by": "string", "_dirty": "boolean", "_new": "boolean"}
    for c in _state_columns(rules):
        if c == "_kind":
            cols.append(F.lit(kind).alias(c))
        elif c in fixed:
            cols.append(F.lit(fixed[c]).cast(types.get(c, "string")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _key_metrics(rules: tuple[MatchRule, ...]) -> list:
    """Per rule, open pooled records and masters holding its keys."""
    is_open = (F.col("_kind") == "p") & F.col("id").isNull()
    is_master = F.col("_kind") == "m"
    return ([F.sum((is_open & rule.has_keys()).cast("long")).alias(f"k{i}") for i, rule in enumerate(rules)]
            + [F.sum((is_master & rule.has_keys()).cast("long")).alias(f"m{i}") for i, rule in enumerate(rules)]
            + [F.sum((is_open & rule.admits_create()).cast("long")).alias(f"c{i}") for i, rule in enumerate(rules)])


def _write_state(state: DataFrame, rules: tuple[MatchRule, ...], written: list[str],
                 creatable: list[int] | None = None) -> tuple[DataFrame, list[int]]:
    """Write the state table partitioned by row kind and return the open part.

    Records matched by this pass (``_kind = 'a'``) are written once, into this
    pass's folder, and never read again by later passes; the next pass reads
    only open records and masters (partition pruning).  The same job counts,
    per rule, the open records and masters holding its keys; a rule whose
    either side is empty cannot match, so its count is reported as zero.
    ``creatable`` receives, per rule, the open records its create step admits.
    """
    spark = state.sparkSession
    obs = Observation()
    path = scratch_path(spark, "resolve")
    state.observe(obs, *_key_metrics(rules)).write.partitionBy("_kind").parquet(path)
    written.append(path)
    got = obs.get
    if creatable is not None:
        creatable[:] = [int(got.get(f"c{i}") or 0) for i in range(len(rules))]
    out = spark.read.schema(state.schema).option("basePath", path).parquet(path) \
        .where(F.col("_kind").isin("p", "m")).select(*_state_columns(rules))
    return out, [int(got.get(f"k{i}") or 0) if int(got.get(f"m{i}") or 0) else 0 for i in range(len(rules))]


def _null_fields(created: DataFrame, state: DataFrame, fields: list[str]) -> DataFrame:
    """New masters with NULL in the identity fields that their rule leaves out."""
    return created.select("*", *[F.lit(None).cast(state.schema[f].dataType).alias(f)
                                 for f in fields if f not in created.columns])


def _can_match(state: DataFrame, rule: MatchRule) -> bool:
    """Whether any open record shares the rule's key with a master (a small
    semi-join over the state table, read for one row at most)."""
    open_pool = state.where((F.col("_kind") == "p") & F.col("id").isNull() & rule.has_keys())
    masters = state.where((F.col("_kind") == "m") & rule.has_keys()).select(*rule.keys)
    return not open_pool.join(masters, list(rule.keys), "left_semi").isEmpty()


def _match_pass(state: DataFrame, rule: MatchRule, rules: tuple[MatchRule, ...], author: str) -> DataFrame:
    """One pass: link open records to the lowest master id sharing the rule's
    key, and let the newest such record survive onto each matched master."""
    pool = state.where(F.col("_kind") == "p")
    work = state.where(F.col("_kind") == "m").drop("_kind", "link_id")
    open_pool = pool.where(F.col("id").isNull())
    best = work.where(rule.has_keys()).groupBy(*rule.keys).agg(F.min("id").alias("_best"))
    new_work = _as_state(survive_by_key(work, open_pool, rule, author, dirty_col="_dirty"), "m", rules,
                         link_id=None)
    new_pool = (pool.join(best, list(rule.keys), "left")
                .withColumn("id", F.coalesce("id", "_best"))
                .withColumn("_kind", F.when(F.col("id").isNotNull(), F.lit("a")).otherwise(F.lit("p")))
                .select(*_state_columns(rules)))
    return new_work.unionByName(new_pool)


def resolve_pool(pool: DataFrame, master: DataFrame, rules: tuple[MatchRule, ...], author: str,
                 next_id: int) -> SourceResolution:
    """Run the waterfall for one staged pool against ``master``.

    Pool records (``_kind = 'p'``, ``id`` = the master they matched) and the
    working set of masters (``_kind = 'm'``) share one state table, so a pass
    is a single written table.  New master ids start at ``next_id + 1`` and
    follow the winning link id.
    """
    pool = pool.select("link_id", "last_modified_ts", *identity_fields(rules))
    work = _working_set(pool, master, rules)
    written: list[str] = []
    creatable: list[int] = []
    state, counts = _write_state(
        _as_state(pool, "p", rules, id=None, last_modified_by=None, _dirty=False, _new=False)
        .unionByName(_as_state(work, "m", rules, link_id=None, _dirty=False, _new=False)), rules, written, creatable)
    base = F.lit(next_id)
    for phase in range(len(rules) + 1):
        if phase > 0:
            rule = rules[phase - 1]
            creates = creatable[phase - 1] > 0
            if creates:
                open_pool = state.where((F.col("_kind") == "p") & F.col("id").isNull())
                # New ids continue above every id in the state, in winning-link order.
                top = state.where(F.col("_kind") == "m").select(F.coalesce(F.max("id"), base).cast("bigint")).scalar()
                created = number_by_int_key(create_masters(open_pool, rule), "winner", base=F.greatest(top, base))
                created = _null_fields(created, state, identity_fields(rules))
                state = state.unionByName(_as_state(created, "m", rules, link_id=None, last_modified_by=author,
                                                    _dirty=True, _new=True))
            passes = list(enumerate(rules))[phase - 1:]
        else:
            passes = list(enumerate(rules))
        for i, rule in passes:
            created_here = phase > 0 and i == phase - 1 and creates
            if counts[i] == 0 and not created_here:
                continue
            if not created_here and not _can_match(state, rule):
                continue
            state, counts = _write_state(_match_pass(state, rule, rules, author), rules, written, creatable)
    spark = pool.sparkSession
    assignments = None
    for path in written:
        part = (spark.read.schema(state.schema).option("basePath", path).parquet(path).where(F.col("_kind") == "a")
                .select("link_id", F.col("id").alias("patient_id"), "last_modified_ts"))
        assignments = part if assignments is None else assignments.unionByName(part)
    changed = state.where((F.col("_kind") == "m") & F.col("_dirty")).select(*work_columns(rules), "_new")
    return SourceResolution(changed, assignments, written)


def changed_masters(master: DataFrame, changed: DataFrame) -> DataFrame:
    """Whole rows of the masters that resolution changed or created; columns that
    it does not set keep their value, or take their default in a created master."""
    fields = [c for c in changed.columns if c != "_new"]
    new_values = changed.where(~F.col("_new")).select(*[F.col(c).alias(f"_c_{c}") for c in fields])
    updated = master.join(new_values, F.col("id") == F.col("_c_id")).select(
        *[(F.col(f"_c_{c}") if c in fields else F.col(c)).alias(c) for c in master.columns])
    created = changed.where(F.col("_new")).select(
        *[(F.col(f.name) if f.name in fields else F.lit(MASTER_DEFAULTS.get(f.name)).cast(f.dataType)).alias(f.name)
          for f in master.schema.fields])
    return updated.unionByName(created)


def assigned_links(links: DataFrame, assignments: DataFrame, author: str) -> DataFrame:
    """Each assigned link pointing at its master, with the record's time and author."""
    found = assignments.select(F.col("link_id").alias("id"), "patient_id", "last_modified_ts")
    return links.select("id", "source_id", "uid").join(found, "id").select(
        "id", "patient_id", "source_id", "uid", "last_modified_ts", F.lit(author).alias("last_modified_by"))


def resolve_layers(pool: DataFrame, master: LayeredTable, links: LayeredTable, rules: tuple[MatchRule, ...],
                   author: str) -> tuple[LayeredTable, LayeredTable]:
    """Resolve one source's staged pool; only changed masters and links are written."""
    before = master.table()
    next_id = int(before.select(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    res = resolve_pool(pool, before, rules, author, next_id)
    master = master.with_changes(changed_masters(before, res.changed_masters), "changed-masters")
    links = links.with_changes(assigned_links(links.table(), res.assignments, author), "assigned-links")
    # What the passes left is in the written changes now.
    remove_own_scratch(pool.sparkSession, res.scratch)
    return master, links


def resolve_source(pool: DataFrame, master: DataFrame, links: DataFrame, rules: tuple[MatchRule, ...],
                   author: str) -> tuple[DataFrame, DataFrame]:
    """Resolve one source's staged pool; returns (master, links)."""
    resolved = resolve_layers(pool, LayeredTable(master), LayeredTable(links.select(*LINK_COLUMNS)), rules, author)
    return resolved[0].table(), resolved[1].table()


def by_priority(sources: Iterable[Source]) -> list[Source]:
    """The enabled sources in the order in which they are resolved."""
    return sorted([s for s in sources if s.enabled], key=lambda s: (s.priority, s.id))


def resolve_domain(views: ViewCatalog, sources: list[Source], master: DataFrame, links: DataFrame | LayeredTable,
                   rules: tuple[MatchRule, ...], touched: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """For each enabled source in priority order: stage its changed or
    unassigned links against its watermark, drop unmatchable records and run
    the waterfall.  Priority decides who creates a master; recency decides
    whose values survive.  The returned tables are not written yet.

    The watermark is the newest time of the masters a source links to, which
    another source can raise, so a changed record can be skipped.  Passing
    ``touched`` link ids stages those links too."""
    layered = links if isinstance(links, LayeredTable) else LayeredTable(links.select(*LINK_COLUMNS))
    masters = LayeredTable(master)
    for source in by_priority(sources):
        pool = stage_source(layered.table(), masters.table(), views, source, touched)
        masters, layered = resolve_layers(pool, masters, layered, rules, source.author)
    return masters.table(), layered.table()

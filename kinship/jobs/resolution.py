"""Resolution jobs: first load, incremental resolution and the daily run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinship.config import Source
from kinship.domains.definition import DomainDefinition
from kinship.domains.patient import PATIENT_RULES, PATIENT_VIEWS
from kinship.jobs.context import open_domain
from kinship.jobs.state import LINKS, MASTER, RunState
from kinship.operators.comparison import compare_groupings
from kinship.operators.links import stage_source
from kinship.operators.master import conform_master, empty_master, master_migrate as migrate
from kinship.plans import daily_run
from kinship.plans.delivery_run import DeliveryState, run_deliveries
from kinship.plans.resolve import resolve_domain as resolve_all, resolve_source as resolve_one
from kinship.session import materialize, scratch_path
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from kinship.sources.deliveries import Deliveries


def first_load_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve both sources from an empty crosswalk and master; golden records
    with the number of links each received."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    res = daily_run.first_load(d.views, d.sources, PATIENT_RULES, scratch_path(spark, "first-load"))
    return daily_run.with_link_counts(res.master, res.links)


def resolve_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage changed or unassigned links of each enabled source, match, create
    and survive; returns the crosswalk after resolution (master saved too)."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    out = scratch_path(spark, "resolve")
    master, links = resolve_all(d.views, d.sources, conform_master(d.master), d.links, PATIENT_RULES)
    materialize(master, f"{out}/master")
    return materialize(links, f"{out}/links")


def resolve_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the waterfall for the priority-1 source's staged pool alone;
    returns the crosswalk after that source."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    source = d.sources[0]
    master = conform_master(d.master)
    pool = stage_source(d.links, master, d.views, source)
    _, links = resolve_one(pool, master, d.links, PATIENT_RULES, source.author)
    return links


def daily_domain_run(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """The scheduled run: refresh links, resolve, build metadata and write it
    back; links and master are saved for the next run, which starts from them
    when it is given the same ``state_dir``.  Returns the master."""
    state = RunState(spark, state_dir)
    d = open_domain(spark, tables_dir, **state.latest())
    d.require_valid_registry()
    res = daily_run.run_domain(d.views, d.sources, conform_master(d.master), d.links, PATIENT_RULES, state.run,
                               d.edges, d.metadata)
    state.complete()
    return res.master


def master_migrate(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Carry the saved master into the current schema; the result takes the old
    table's place for runs with the same ``state_dir``."""
    state = RunState(spark, state_dir)
    master = materialize(migrate(open_domain(spark, tables_dir, **state.latest()).master), f"{state.run}/{MASTER}")
    state.complete()
    return master


def configured_domain_run(spark: SparkSession, tables: TableSet, domain: DomainDefinition,
                          state_dir: str | None = None) -> daily_run.RunResult:
    """One run of any domain from its definition: link upkeep and resolution.

    Links and master are the domain's own tables (``<name>_link``,
    ``<name>_master``); a run continues from what the last one left in
    ``state_dir``, and the first starts empty."""
    names = (f"{domain.name}_link", f"{domain.name}_master")
    state = RunState(spark, state_dir, names)
    saved = state.latest()
    links = saved.get(names[0], daily_run.empty_links(spark))
    master = saved.get(names[1], domain.empty_master(spark))
    result = daily_run.run_domain(ViewCatalog(tables, domain.views), list(domain.sources), master, links, domain.rules,
                                  state.run, entity=domain.name)
    state.complete()
    return result


def delivered_domain_run(deliveries: Deliveries, sources: Sequence[Source], state_dir: str | None = None,
                         views: Mapping[str, ViewDef] = PATIENT_VIEWS) -> DeliveryState:
    """One run over what landed since the run before: link upkeep and resolution
    that read no older delivery (see ``plans.delivery_run``).  The first run in
    ``state_dir`` starts without links or golden records and takes in all
    deliveries there are."""
    spark = deliveries.spark
    kept = {LINKS: "links", MASTER: "master", "delivery_log": "log", "record_versions": "versions", "waiting_records": "waiting"}
    state = RunState(spark, state_dir, tuple(kept))
    saved = {LINKS: daily_run.empty_links(spark), MASTER: empty_master(spark)} | state.latest()
    before = DeliveryState(**{kept[table]: df for table, df in saved.items()})
    after = run_deliveries(deliveries, views, sources, PATIENT_RULES, before)
    if after is before:
        return before
    tables = {table: getattr(after, field) for table, field in kept.items()}
    written = {kept[t]: materialize(df, f"{state.run}/{t}") for t, df in tables.items() if df is not None}
    state.complete()
    return DeliveryState(**written)


def _delivery_year(column: str) -> Column:
    return F.coalesce(F.year(column), F.lit(1900))


def domain_run_replay(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Rebuild links and golden records from the deliveries of each year.

    Starts without links or masters; every run sees the rows delivered so far
    and continues from the tables that the run before saved.  Returns one row
    of counts per year."""
    folder = state_dir or scratch_path(spark, "replay")
    feeds = {"patient": "extract_ts", "private_client": "lmd"}
    tables = TableSet(spark, tables_dir)
    open_domain(spark, tables_dir).require_valid_registry()
    years = reduce(DataFrame.unionByName, [tables[t].select(_delivery_year(c).alias("year")) for t, c in feeds.items()])
    links, master = daily_run.empty_links(spark), empty_master(spark)
    known = (0, 0)
    rows = []
    for year in sorted(r["year"] for r in years.distinct().collect()):
        state = RunState(spark, folder)
        saved = state.latest()
        d = open_domain(spark, tables_dir, **{t: tables[t].where(_delivery_year(c) <= year) for t, c in feeds.items()})
        result = daily_run.run_domain(d.views, d.sources, saved.get(MASTER, master), saved.get(LINKS, links),
                                      PATIENT_RULES, state.run)
        state.complete()
        n_links, assigned = result.links.agg(F.count("id"), F.count("patient_id")).first()
        n_masters = result.master.count()
        rows.append((year, n_links - known[0], n_links, n_masters - known[1], n_masters, assigned))
        known = (n_links, n_masters)
    return spark.createDataFrame(rows, "run_year int, new_links long, links long, new_masters long, masters long, "
                                       "assigned_links long")


def parallel_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What becomes of each saved golden record when all are rebuilt from the
    extracts, as before switching over from an older system."""
    d = open_domain(spark, tables_dir)
    d.require_valid_registry()
    rebuilt = daily_run.first_load(d.views, d.sources, PATIENT_RULES, scratch_path(spark, "rebuilt"))
    return compare_groupings(d.links, rebuilt.links)

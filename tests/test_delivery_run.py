"""Runs over new deliveries against runs over everything delivered so far.
People, identifiers and addresses are made up for the test."""

import random
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.resolution import delivered_domain_run
from kinship.operators.master import empty_master
from kinship.plans.daily_run import empty_links, run_domain
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from kinship.sources.deliveries import Deliveries
from tests.test_resolution import SCHEMA, source

VIEWS = {"a": ViewDef("a", "uid", load_ts="loaded", business_ts="ts"), "b": ViewDef("b", "uid", versioned=False)}
VERSIONED = SCHEMA + ", loaded timestamp_ntz"
START = datetime(2024, 1, 1)


def land(spark, folder, table, name, rows):
    schema = VERSIONED if table == "a" else SCHEMA
    df = spark.createDataFrame([r + (r[-1],) if table == "a" and len(r) == 8 else r for r in rows], schema)
    df.coalesce(1).write.parquet(f"{folder}/{table}/delivery={name}")
    return df


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def spoil(folder, name):
    """Makes a delivery's files unreadable, so that a run that opened them would fail."""
    for file in Path(folder).glob(f"*/delivery={name}/part-*"):
        file.write_bytes(b"not to be read")
    for file in Path(folder).glob(f"*/delivery={name}/.part-*"):
        file.write_bytes(b"")


def test_equals_runs_over_all_deliveries(spark, tmp_path):
    rng = random.Random(0)
    pick = lambda *values: rng.choice(values)
    clock = iter(range(10 ** 6))

    def record(uid):
        return (uid, pick(None, None, 1, 2, 3), pick("Ann", "Bob", None), pick("Lee", "Ray", None), pick(date(1980, 1, 1), None),
                pick("P1", "P2", None), pick("x@x", "y@x", None), START + timedelta(hours=next(clock)))

    sources = [source(1, "a"), source(2, "b")]
    landed: dict[str, list[DataFrame]] = {"a": [], "b": []}
    links, master = empty_links(spark), empty_master(spark)
    for n in range(3):
        for table in landed:
            uids = rng.sample(range(12), 6)
            landed[table].append(land(spark, tmp_path / "in", table, n, [record(f"{table}{i}") for i in uids]))
        got = delivered_domain_run(Deliveries(spark, str(tmp_path / "in")), sources, str(tmp_path / "state"), VIEWS)
        spoil(tmp_path / "in", n)
        everything = {t: reduce(DataFrame.unionByName, dfs) for t, dfs in landed.items()}
        full = run_domain(ViewCatalog(TableSet(spark, "unused", everything), VIEWS), sources, master, links, PATIENT_RULES,
                          str(tmp_path / f"full{n}"), stage_touched=True)
        links, master = full.links, full.master
        assert rows(got.links.select(*links.columns)) == rows(links)
        assert rows(got.master.select(*master.columns)) == rows(master)


def test_changes_behind_a_raised_master_time_late_versions_and_sources_switched_on_later(spark, tmp_path):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    day = lambda n: START + timedelta(days=n)
    run = lambda sources: delivered_domain_run(Deliveries(spark, folder), sources, state, VIEWS)
    masters = lambda result: {r["uid"]: r["patient_id"] for r in result.links.collect()}
    a, b = source(1, "a"), source(2, "b")
    off = replace(b, enabled=False)
    land(spark, folder, "a", "1", [("a1", 1, "Ann", "Lee", None, None, None, day(1)), ("a2", 2, "Bob", "Ray", None, None, None, day(1))])
    land(spark, folder, "b", "1", [("b1", 1, "Ann", "Lee", None, None, None, day(9))])
    assert masters(run([a, off])) == {"a1": 1, "a2": 2, "b1": None}
    # The second source is switched on: its first delivery is resolved now, and raises the time of master 1.
    assert masters(run([a, b])) == {"a1": 1, "a2": 2, "b1": 1}
    spoil(folder, "1")
    # a1 moves to the other identifier; a version of a2 that was extracted before the known one comes late.
    land(spark, folder, "a", "2", [("a1", 2, "Ann", "Lee", None, None, None, day(3), day(3)),
                                   ("a2", 1, "Old", "Ray", None, None, None, day(0), day(0)),
                                   (None, 7, None, None, None, None, None, day(4), day(4))])
    land(spark, folder, "b", "2", [("b1", 2, "Old", "Lee", None, None, None, day(2))])
    third = run([a, b])
    assert masters(third) == {"a1": 2, "a2": 2, "b1": 1}
    again = run([a, b])
    assert rows(again.links) == rows(third.links) and rows(again.log) == rows(third.log)

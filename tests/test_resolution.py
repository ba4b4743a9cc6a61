"""Two-run resolution scenario: source A into an empty master, then source B.

All people, identifiers and addresses here are made up for the test.
"""

from datetime import date, datetime

import pytest

from kinship.config import Source
from kinship.domains.patient import PATIENT_RULES
from kinship.operators.links import refresh_links
from kinship.operators.master import empty_master
from kinship.plans.daily_run import empty_links
from kinship.plans.resolve import resolve_domain
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef

SCHEMA = ("uid string, nhs bigint, first string, last string, dob date, post string, email string, "
          "ts timestamp_ntz")
D80, D70, D90, D91 = date(1980, 1, 1), date(1970, 2, 2), date(1990, 3, 3), date(1991, 4, 4)


def day(n):
    return datetime(2024, 1, n)


A = [
    ("a1", 111, "Ann", "Lee", D80, "P1", "ann@x", day(1)),
    ("a2", 111, "Anne", "Lee", D80, "P1", None, day(2)),
    ("a3", None, "Bob", "Ray", D70, "P2", "bob@x", day(3)),
    ("a4", None, None, None, D70, None, "bob@x", day(4)),
    ("a5", None, None, None, D90, None, "cy@x", day(5)),
    ("a6", None, "Di", None, D91, None, "di@x", day(6)),
    ("a7", None, "Ed", "Fox", None, None, None, day(7)),
]
B = [
    ("b1", 111, "Ann", "Lee", D80, "P9", "old@x", day(1)),
    ("b2", 222, "Bob", "Ray", D70, "P2", None, day(8)),
    ("b3", None, "Cy", "Orr", D90, "P3", "cy@x", day(9)),
    ("b4", None, "bob", "Ray", D70, "P2", None, day(9)),
]
FIELDS = {"nhs_number": "nhs", "first_name": "first", "last_name": "last", "dob": "dob", "post_code": "post",
          "email_address": "email"}


def source(i, name):
    return Source(id=i, name=name, enabled=True, priority=i, root_table_name=name, root_view_name=name,
                  uid_field="uid", last_modified_ts_field="ts", field_map=FIELDS)


@pytest.fixture(scope="module")
def runs(spark):
    tables = TableSet(spark, "unused", {"a": spark.createDataFrame(A, SCHEMA), "b": spark.createDataFrame(B, SCHEMA)})
    views = ViewCatalog(tables, {"a": ViewDef("a", "uid", versioned=False), "b": ViewDef("b", "uid", versioned=False)})
    sa, sb = source(1, "a"), source(2, "b")
    links = refresh_links(empty_links(spark), views, [sa])
    master1, links1 = resolve_domain(views, [sa], empty_master(spark), links, PATIENT_RULES)
    links = refresh_links(links1, views, [sa, sb])
    master2, links2 = resolve_domain(views, [sa, sb], master1, links, PATIENT_RULES)
    return master1, links1, master2, links2


def targets(links):
    return {r["uid"]: r["patient_id"] for r in links.collect()}


def test_first_run_links(runs):
    _, links1, _, _ = runs
    assert targets(links1) == {"a1": 1, "a2": 1, "a3": 2, "a4": 2, "a5": 3, "a6": None, "a7": None}


def test_second_run_links(runs):
    _, _, _, links2 = runs
    assert targets(links2) == {"a1": 1, "a2": 1, "a3": 2, "a4": 2, "a5": 3, "a6": None, "a7": None,
                               "b1": 1, "b2": 2, "b3": 3, "b4": 4}


def test_second_run_master(runs):
    _, _, master2, _ = runs
    got = {r["id"]: (r["nhs_number"], r["first_name"], r["last_name"], r["dob"], r["post_code"], r["email_address"],
                     r["last_modified_ts"]) for r in master2.collect()}
    assert got == {
        1: (111, "Anne", "Lee", D80, "P1", None, day(2)),
        2: (222, "Bob", "Ray", D70, "P2", "bob@x", day(8)),
        3: (None, "Cy", "Orr", D90, "P3", "cy@x", day(9)),
        4: (None, "bob", "Ray", D70, "P2", None, day(9)),
    }


def test_invariants(runs):
    _, _, master2, links2 = runs
    ids = {r["id"] for r in master2.collect()}
    rows = links2.collect()
    assert len({(r["source_id"], r["uid"]) for r in rows}) == len(rows)
    assert all(r["patient_id"] in ids for r in rows if r["patient_id"] is not None)
    assert {r["is_deceased"] for r in master2.collect()} == {False}


def test_master_timestamps_never_fall(runs):
    master1, _, master2, _ = runs
    before = {r["id"]: r["last_modified_ts"] for r in master1.collect()}
    after = {r["id"]: r["last_modified_ts"] for r in master2.collect()}
    assert all(after[i] >= t for i, t in before.items())

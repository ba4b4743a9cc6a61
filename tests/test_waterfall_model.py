"""The resolution waterfall equals a plain-Python statement of it on random
small pools drawn from tiny value sets (so keys collide, NULLs abound and
timestamps tie).  All values are made up for the test."""

import random
from datetime import date, datetime

import pytest

from kinship.config import IDENTITY_FIELDS
from kinship.domains.patient import PATIENT_RULES
from kinship.operators.master import conform_master
from kinship.plans.resolve import resolve_source

POOL = ("link_id bigint, last_modified_ts timestamp_ntz, nhs_number bigint, first_name string, last_name string, "
        "dob date, post_code string, email_address string")
MASTER = ("id bigint, nhs_number bigint, first_name string, last_name string, dob date, post_code string, "
          "email_address string, last_modified_ts timestamp_ntz, last_modified_by string")
LINKS = "id bigint, patient_id bigint, source_id bigint, uid string, last_modified_ts timestamp_ntz, last_modified_by string"
VALUES = {"nhs_number": [None, None, 1, 2], "first_name": [None, "a", "b"], "last_name": [None, "x"],
          "dob": [None, date(1990, 1, 1), date(1991, 1, 1)], "post_code": [None, "p"],
          "email_address": [None, "e", "f"]}


def ts_key(ts):
    return (ts is not None, ts)


def model(pool, masters, rules, author):
    masters = {m["id"]: dict(m) for m in masters}
    open_ = {r["link_id"]: r for r in pool}
    assigned = {}
    next_id = max(masters, default=0)

    def keyed(rows, rule):
        return [r for r in rows if all(r[k] is not None for k in rule.keys)]

    def newest_per_key(rows, rule):
        best = {}
        for r in rows:
            key = tuple(r[k] for k in rule.keys)
            cur = best.get(key)
            if cur is None or (ts_key(r["last_modified_ts"]), -r["link_id"]) > (ts_key(cur["last_modified_ts"]),
                                                                                 -cur["link_id"]):
                best[key] = r
        return best

    def run_pass(rule):
        recs = keyed(list(open_.values()), rule)
        lowest = {}
        for mid, m in masters.items():
            if all(m[k] is not None for k in rule.keys):
                key = tuple(m[k] for k in rule.keys)
                lowest[key] = min(lowest.get(key, mid), mid)
        newest = newest_per_key(recs, rule)
        for mid, m in masters.items():
            if not all(m[k] is not None for k in rule.keys):
                continue
            r = newest.get(tuple(m[k] for k in rule.keys))
            if r and r["last_modified_ts"] is not None and m["last_modified_ts"] is not None \
                    and r["last_modified_ts"] > m["last_modified_ts"]:
                for f in IDENTITY_FIELDS:
                    m[f] = r[f] if r[f] is not None else m[f]
                m["last_modified_ts"], m["last_modified_by"] = r["last_modified_ts"], author
        for r in recs:
            key = tuple(r[k] for k in rule.keys)
            if key in lowest:
                assigned[r["link_id"]] = lowest[key]
                del open_[r["link_id"]]

    for rule in rules:
        run_pass(rule)
    for i, rule in enumerate(rules):
        admitted = [r for r in keyed(list(open_.values()), rule) if all(r[k] is None for k in rule.require_null)]
        winners = sorted(newest_per_key(admitted, rule).items(), key=lambda kv: kv[1]["link_id"])
        for key, r in winners:
            next_id += 1
            m = {f: (r[f] if f in rule.keys or f in rule.carry else None) for f in IDENTITY_FIELDS}
            m.update(id=next_id, last_modified_ts=r["last_modified_ts"], last_modified_by=author)
            masters[next_id] = m
        for later in rules[i:]:
            run_pass(later)
    return assigned, masters


def random_case(seed):
    rnd = random.Random(seed)
    days = [None] + [datetime(2024, 1, d) for d in (1, 2, 3)]
    pool = []
    for link_id in range(1, 25):
        r = {f: rnd.choice(v) for f, v in VALUES.items()}
        r.update(link_id=link_id, last_modified_ts=rnd.choice(days))
        pool.append(r)
    masters = []
    for mid in range(1, 4):
        m = {f: rnd.choice(v) for f, v in VALUES.items()}
        m.update(id=mid, last_modified_ts=rnd.choice(days), last_modified_by="before")
        masters.append(m)
    return pool, masters


def updated_master_case():
    """A made-up person whose master moves by an email match, after which an
    older open record matches it by name."""
    def row(**values):
        return {f: None for f in IDENTITY_FIELDS} | {
            "first_name": "Ann", "last_name": "Lee", "dob": date(1980, 1, 1)} | values

    pool = [row(link_id=1, post_code="P2", email_address="e1", last_modified_ts=datetime(2024, 1, 2)),
            row(link_id=2, post_code="P2", last_modified_ts=datetime(2024, 1, 3))]
    return pool, [row(id=1, nhs_number=1, post_code="P1", email_address="e1", last_modified_ts=datetime(2024, 1, 1),
                      last_modified_by="before")]


def test_passes_follow_a_create_step_without_creations(spark):
    pool, masters = updated_master_case()
    assigned, expected = model(pool, masters, PATIENT_RULES, "resolve:test")
    assert assigned == {1: 1, 2: 1} and len(expected) == 1
    check_case(spark, pool, masters)


@pytest.mark.parametrize("seed", [3, 11, 29])
def test_waterfall_matches_model(spark, seed):
    check_case(spark, *random_case(seed))


@pytest.mark.parametrize("seed", [1, 2, 5])
def test_small_pools_without_identifiers_match_model(spark, seed):
    pool, masters = random_case(seed)
    check_case(spark, [r | {"nhs_number": None} for r in pool[:4]], masters)


def check_case(spark, pool, masters):
    cols = ["link_id", "last_modified_ts", *IDENTITY_FIELDS]
    pool_df = spark.createDataFrame([tuple(r[c] for c in cols) for r in pool], POOL)
    mcols = ["id", *IDENTITY_FIELDS, "last_modified_ts", "last_modified_by"]
    master_df = conform_master(spark.createDataFrame([tuple(m[c] for c in mcols) for m in masters], MASTER))
    links_df = spark.createDataFrame([(r["link_id"], None, 1, str(r["link_id"]), None, None) for r in pool], LINKS)
    new_master, new_links = resolve_source(pool_df, master_df, links_df, PATIENT_RULES, "resolve:test")
    exp_assigned, exp_masters = model(pool, masters, PATIENT_RULES, "resolve:test")
    got_assigned = {r["id"]: r["patient_id"] for r in new_links.collect() if r["patient_id"] is not None}
    assert got_assigned == exp_assigned
    got_masters = {r["id"]: tuple(r[c] for c in mcols) for r in new_master.collect()}
    assert got_masters == {i: tuple(m[c] for c in mcols) for i, m in exp_masters.items()}

"""Probabilistic linkage.  All people are made up."""

import datetime
import os
import random

import pytest
from pyspark.sql import functions as F

from kinship.jobs.context import open_domain
from kinship.jobs.linkage import learned_weights, probabilistic_client_linkage
from kinship.operators import linkage

SCHEMA = "id string, first_name string, last_name string, dob date, post_code string, email_address string"


def people(n, seed=3):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdefgiklmnoprstuv") for _ in range(7)).title()
    firsts, lasts = [word() for _ in range(30)], [word() for _ in range(80)]
    born = lambda: datetime.date(1940, 1, 1) + datetime.timedelta(rng.randrange(20_000))
    return [(str(i), rng.choice(firsts), rng.choice(lasts), born(), f"AB{rng.randrange(90)} {rng.randrange(9)}XY", f"{word()}@example.org")
            for i in range(n)]


def noisy(person, rng):
    """The person as another clerk may have typed them in."""
    id_, first, last, dob, post_code, email = person
    return (f"c{id_}", first.upper() if rng.random() < 0.3 else first, last[:-1] if rng.random() < 0.1 else f" {last}",
            dob + datetime.timedelta(rng.random() < 0.1), None if rng.random() < 0.2 else post_code.replace(" ", ""),
            "no.email@example.invalid" if rng.random() < 0.4 else email)


def test_people_are_found_despite_typing_errors(spark, tmp_path):
    rng = random.Random(4)
    known = people(1500)
    clients = [noisy(p, rng) for p in known[:700]] + [(f"x{p[0]}", *p[1:]) for p in people(300, seed=9)] + [("empty",) + (None,) * 5]
    left, right = linkage.without_placeholders(*[linkage.comparable(spark.createDataFrame(rows, SCHEMA), "id") for rows in (clients, known)])
    assert left.where(F.col("email_address") == "no.email@example.invalid").isEmpty()
    pairs = linkage.compared_pairs(left, right).cache()
    assert pairs.count() == pairs.select("left_id", "right_id").distinct().count()
    weights = learned_weights(spark, pairs, str(tmp_path))
    found = {r.left_id: r.right_id for r in linkage.best_links(pairs, weights).collect()}
    right_links = sum(client == f"c{person}" for client, person in found.items())
    assert right_links > 0.95 * len(found) and right_links > 0.95 * 700
    # Saved weights are used again, whatever the pairs are.
    assert learned_weights(spark, pairs.limit(0), str(tmp_path)) == weights
    assert learned_weights(spark, pairs.limit(0), str(tmp_path), relearn=True) != weights


def test_crowded_keys_lose_no_pair(spark, monkeypatch):
    rows = people(200)
    left, right = [linkage.comparable(spark.createDataFrame(rows, SCHEMA).withColumn("dob", F.lit(datetime.date(1980, 1, 1))), "id")
                   for _ in range(2)]
    monkeypatch.setattr(linkage, "_CROWD", 2)
    pairs = linkage.compared_pairs(left, right)
    assert pairs.where("left_id = right_id AND first_name = 3 AND last_name = 3 AND email_address = 3").count() == len(rows)


def test_clients_are_linked_as_their_identifiers_say(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    links = probabilistic_client_linkage(spark, folder, state_dir=str(tmp_path))
    assert links.columns == ["client_id", "patient_id", "probability"]
    records = open_domain(spark, folder).person_records().where("nhs_number IS NOT NULL AND nhs_number <> 9999999999")
    clients = records.where("source_id = 2").select(F.col("uid").cast("long").alias("client_id"), F.col("nhs_number").alias("client_number"))
    patients = records.where("source_id = 1").select(F.col("uid").cast("long").alias("patient_id"), "nhs_number")
    both = links.join(clients, "client_id").join(patients, "patient_id")
    agree = both.where("client_number = nhs_number").count()
    findable = clients.join(patients, F.col("client_number") == F.col("nhs_number"), "left_semi").count()
    assert agree >= 0.95 * both.count() and agree >= 0.9 * findable
    assert links.where("probability < 0.5 OR probability > 1").isEmpty()
    assert links.count() == links.select("client_id").distinct().count()

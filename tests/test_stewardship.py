"""Merging masters, retention and care data on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from kinship.operators.care import care_activity, linked_masters
from kinship.operators.merge import merge_duplicates, move_links
from kinship.operators.retention import Purge, expired, free_uids

D = dt.date
T = dt.datetime


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def masters(spark):
    return spark.createDataFrame([
        (1, 7, "Ann", None, T(2024, 1, 1)),
        (2, 7, "Anna", "a@x.example", T(2024, 3, 1)),
        (3, 7, None, "b@x.example", None),
        (4, 99, "Bo", None, T(2024, 1, 1)),     # 99 is the placeholder
        (5, 99, "Cy", None, T(2024, 2, 1)),
        (6, None, "Di", None, None),
    ], "id long, number long, first_name string, email string, last_modified_ts timestamp_ntz")


def test_merge_keeps_lowest_id_with_newest_values(spark):
    merged = merge_duplicates(masters(spark), "number", ("first_name", "email"), (99,))
    got = {r["id"]: r for r in merged.collect()}
    assert tuple(got[1]) == (1, 7, "Anna", "a@x.example", T(2024, 3, 1), 1)
    assert tuple(got[2]) == (2, 7, "Anna", "a@x.example", T(2024, 3, 1), 1)
    assert tuple(got[3]) == (3, 7, None, "b@x.example", None, 1)
    assert [got[i]["surviving_id"] for i in (4, 5, 6)] == [4, 5, 6]
    again = merge_duplicates(merged.drop("surviving_id"), "number", ("first_name", "email"), (99,))
    assert rows(again) == rows(merged)


def test_links_follow_the_survivor(spark):
    merged = merge_duplicates(masters(spark), "number", ("first_name", "email"), (99,))
    links = spark.createDataFrame([(10, 2), (11, 3), (12, 4), (13, None), (14, 77)], "id long, patient_id long")
    assert rows(move_links(links, merged)) == [(10, 1), (11, 1), (12, 4), (13, None), (14, 77)]


def test_expiry(spark):
    df = spark.createDataFrame([
        (1, D(2020, 1, 1), D(2025, 6, 30), None, None),
        (2, D(2020, 1, 1), D(2025, 7, 1), None, None),       # the run date itself is not past
        (3, None, None, D(2024, 6, 30), False),              # a year after discharge: 2025-06-30
        (4, None, None, D(2024, 7, 2), False),
        (5, D(2020, 1, 1), None, None, True),                # held
        (6, None, None, None, None),
    ], "id long, child_retention_date date, adult_retention_date date, latest_discharge_date date, legal_hold boolean")
    assert rows(df.where(expired("2025-07-01")).select("id")) == [(1,), (3,)]


def test_purge_splits_a_table_and_keeps_shared_records(spark):
    links = spark.createDataFrame([(1, 1, "a", 10), (2, 1, "a", 11), (3, 1, "b", 10), (4, 2, "b", 12), (5, 1, None, 10)],
                                  "id long, source_id long, uid string, patient_id long")
    gone = spark.createDataFrame([(10,)], "id long")
    uids = free_uids(links, gone).where(F.col("uid").isNotNull())
    assert rows(uids) == [(1, "b")]

    saved = {}

    def save(df, name):
        saved[name] = df
        return df

    purge = Purge(save)
    table = spark.createDataFrame([(10, "x"), (10, "y"), (11, "z"), (None, "w")], "id long, v string")
    assert rows(purge.remove("records", table, "id", gone, "id")) == [(10,)]
    assert rows(saved["records"]) == [(11, "z"), (None, "w")]
    assert rows(purge.ledger()) == [("records", 10, 2)]


def test_care_activity_lists_each_item_under_all_its_masters(spark):
    visit = "id long, patient_id long, actual_date date, scheduled_date date, clinician_name string"
    appointments = spark.createDataFrame([(1, 5, None, D(2024, 1, 2), "Dr A"), (2, 6, D(2024, 1, 3), None, None),
                                          (None, 5, None, None, "lost")], visit)
    assessments = spark.createDataFrame([(8, 1, 3, D(2024, 2, 1), None), (9, None, 4, None, None)],
                                        "id long, appointment_id long, assessment_type_id long, actual_date date, "
                                        "scheduled_date date")
    types = spark.createDataFrame([(3, "Review")], "id long, assessment_type string")
    clients = spark.createDataFrame([(5, T(2024, 5, 5, 12), "S1")], "client_id long, lmd timestamp_ntz, site_code string")
    links = spark.createDataFrame([(1, "5", 100), (1, "5", 100), (1, "5", 101), (1, "6", 999), (2, "5", 101)],
                                  "source_id int, uid string, patient_id long")
    master = spark.createDataFrame([(100,), (101,)], "id long")
    got = care_activity(appointments, assessments, types, clients, linked_masters(links, master), 1, 2)
    assert rows(got) == sorted([
        (100, "appointment", 1, D(2024, 1, 2), "Dr A"), (101, "appointment", 1, D(2024, 1, 2), "Dr A"),
        (None, "appointment", 2, D(2024, 1, 3), None),
        (100, "assessment", 8, D(2024, 2, 1), "Review"), (101, "assessment", 8, D(2024, 2, 1), "Review"),
        (None, "assessment", 9, None, None),
        (101, "client", 5, D(2024, 5, 5), "S1"),
    ], key=repr)

"""Episodes, withdrawn links and compared groupings.  All rows are made up."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from kinship.jobs.care import episode_domain_resolution
from kinship.jobs.state import RunState
from kinship.jobs.stewardship import link_withdrawal
from kinship.operators.comparison import compare_groupings
from kinship.operators.grouping import group_activities


def test_activities_chain_over_near_days(spark):
    start = datetime.date(2024, 1, 1)
    days = [("a", 0), ("a", 3), ("a", 3), ("a", 5), ("a", 9), ("b", 4)]
    table = spark.createDataFrame([(s, start + datetime.timedelta(d)) for s, d in days], "subject string, day date")
    got = group_activities(table, {"name": "near_dates", "gap_days": 3}).collect()
    assert sorted((r.subject, (r.day - start).days, (r.start - start).days) for r in got) == [
        ("a", 0, 0), ("a", 3, 0), ("a", 3, 0), ("a", 5, 0), ("a", 9, 9), ("b", 4, 4)]
    with pytest.raises(ValueError, match="unknown matcher"):
        group_activities(table, {"name": "guess"})


def test_a_domain_names_its_matcher(spark, small_dir, tmp_path):
    definition = tmp_path / "visit_day.json"
    definition.write_text(json.dumps({"name": "visit_day", "matcher": {"name": "same_day"}}))
    days = episode_domain_resolution(spark, small_dir, str(tmp_path / "state"), definition)
    assert days.where("start_date <> end_date").isEmpty() and days.count() > episode_domain_resolution(spark, small_dir).count()
    saved = RunState(spark, str(tmp_path / "state"), ("visit_day_master", "visit_day_link")).latest()
    assert saved["visit_day_link"].count() == days.agg(F.sum(F.col("appointments") + F.col("assessments"))).first()[0]


def test_without_withdrawn_links_nothing_changes(spark, small_dir, tmp_path):
    master = spark.read.parquet(f"{small_dir}/patient_master.parquet")
    left = link_withdrawal(spark, small_dir, spark.createDataFrame([], "id long"), str(tmp_path))
    columns = [c for c in left.columns if c not in ("restored", "links")]
    assert left.where("restored").isEmpty()
    assert left.select(columns).exceptAll(master.select(columns)).isEmpty() and left.count() == master.count()
    assert RunState(spark, str(tmp_path)).latest()["patient_master"].columns == master.columns


def test_outcomes_of_a_rebuild(spark):
    schema = "source_id int, uid string, patient_id long"
    old = {"a": 1, "b": 1, "c": 2, "d": 2, "e": 3, "f": 4, "g": 5, "h": 5, "i": 6, "j": 7, "k": None}
    new = {"a": 10, "b": 10, "c": 20, "d": 21, "e": 30, "f": 30, "g": 50, "h": 51, "i": 51, "j": None, "k": 80}
    frames = [spark.createDataFrame([(1, u, p) for u, p in side.items()], schema) for side in (old, new)]
    got = {(r.patient_id, r.rebuilt_masters, r.records, r.outcome) for r in compare_groupings(*frames).collect()}
    assert got == {(1, 1, 2, "same"), (2, 2, 2, "split"), (3, 1, 1, "merged"), (4, 1, 1, "merged"), (5, 2, 2, "regrouped"),
                   (6, 1, 1, "regrouped"), (7, 0, 1, "missing"), (None, 1, 1, "new")}

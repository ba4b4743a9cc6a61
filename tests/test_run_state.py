"""Runs go on from what the runs before them saved."""

import pytest

from kinship.jobs.crosswalk import link_refresh
from kinship.jobs.resolution import daily_domain_run
from kinship.jobs.state import RunState
from kinship.streaming.sinks import read_batches


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_the_second_run_keeps_the_ids_of_the_first(spark, small_dir, tmp_path):
    first = daily_domain_run(spark, small_dir, str(tmp_path)).select("id", "nhs_number")
    state = RunState(spark, str(tmp_path)).latest()
    assert rows(state["patient_master"].select("id", "nhs_number")) == rows(first)
    links = {r["id"]: (r["source_id"], r["uid"]) for r in state["patient_link"].collect()}
    second = link_refresh(spark, small_dir, str(tmp_path))
    assert {r["id"]: (r["source_id"], r["uid"]) for r in second.collect()} == links


def test_a_run_that_broke_off_is_not_taken_up(spark, tmp_path):
    done, broken = RunState(spark, str(tmp_path)), RunState(spark, str(tmp_path))
    spark.range(3).write.parquet(f"{done.run}/patient_link")
    done.complete()
    spark.range(9).write.parquet(f"{broken.run}/patient_link")
    assert RunState(spark, str(tmp_path)).latest()["patient_link"].count() == 3


def test_unfinished_and_damaged_batches(spark, tmp_path):
    assert read_batches(spark, str(tmp_path / "none"), "id bigint").count() == 0
    spark.range(3).write.parquet(str(tmp_path / "batch_id=0"))
    unfinished = tmp_path / "batch_id=1"
    unfinished.mkdir()
    (unfinished / "part-0.parquet").write_bytes(b"not yet whole")
    assert read_batches(spark, str(tmp_path), "id bigint").count() == 3
    (unfinished / "_SUCCESS").touch()
    with pytest.raises(Exception, match="part-0.parquet"):
        read_batches(spark, str(tmp_path), "id bigint").collect()

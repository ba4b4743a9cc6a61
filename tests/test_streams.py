"""Streams equal their batch definitions whatever the batching, order and restarts."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from kinship.jobs.streams import appointment_activity_stream, current_patient_stream, landing_stream
from kinship.operators.snapshot import current_extract
from kinship.streaming.activity_stream import read_activity, start_activity_stream
from kinship.streaming.current_view import read_current_view, start_current_view
from kinship.streaming.link_stream import apply_link_updates, read_link_updates, start_link_stream


def split_files(df, folder, parts, seed, first=0):
    """Land ``df`` as ``parts`` single Parquet files in a shuffled order."""
    os.makedirs(folder, exist_ok=True)
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for p in range(parts):
        staging = tempfile.mkdtemp(prefix="landing-")
        shuffled.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(staging)
        part = glob.glob(f"{staging}/part-*.parquet")[0]
        os.rename(part, f"{folder}/land-{first + p:03d}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_current_view_stream_with_restart(spark, small_dir):
    patient = spark.read.parquet(f"{small_dir}/patient.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    split_files(patient, f"{work}/land1", 4, seed=1)
    stream = landing_stream(spark, f"{work}/land1", "patient", max_files=1, pattern="*.parquet")
    start_current_view(stream, "id", ["extract_ts", "last_modified"], f"{work}/out", f"{work}/ck", drop=("extract_ts",))
    # A second delivery lands after a restart of the same query.
    split_files(patient.limit(50), f"{work}/land1", 1, seed=2, first=900)
    stream = landing_stream(spark, f"{work}/land1", "patient", max_files=2, pattern="*.parquet")
    start_current_view(stream, "id", ["extract_ts", "last_modified"], f"{work}/out", f"{work}/ck", drop=("extract_ts",))
    got = read_current_view(spark, f"{work}/out", "id")
    exp = current_extract(patient)
    assert sorted(r["id"] or -1 for r in got.collect()) == sorted(r["id"] or -1 for r in exp.collect())
    # Keys and the fields that decide the version agree exactly.
    cols = ["id", "last_modified"]
    assert rows(got.select(*cols)) == rows(exp.select(*cols))


def test_activity_stream_equals_batch(spark, small_dir):
    appt = spark.read.parquet(f"{small_dir}/appointment.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    split_files(appt, f"{work}/land", 3, seed=3)
    stream = landing_stream(spark, f"{work}/land", "appointment", max_files=1, pattern="*.parquet")
    start_activity_stream(stream, f"{work}/out", f"{work}/ck")
    got = read_activity(spark, f"{work}/out")
    cur = current_extract(appt).where(F.col("id").isNotNull() & F.col("patient_id").isNotNull())
    exp = cur.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("appointments"),
        F.sum((F.col("actual_date").isNotNull() & ~F.coalesce(F.col("cancelled"), F.lit(False))).cast("long"))
        .alias("attended"),
        F.sum(F.coalesce(F.col("cancelled"), F.lit(False)).cast("long")).alias("cancelled"),
        F.min("actual_date").alias("first_actual_date"), F.max("actual_date").alias("last_actual_date"))
    assert rows(got.select(*exp.columns)) == rows(exp)


def test_link_stream_ids_do_not_depend_on_batching(spark, small_dir):
    pc = spark.read.parquet(f"{small_dir}/private_client.parquet")
    links = spark.read.parquet(f"{small_dir}/patient_link.parquet")
    results = []
    for parts, seed in ((1, 5), (4, 6)):
        work = tempfile.mkdtemp(prefix="stream-")
        split_files(pc, f"{work}/land", parts, seed=seed)
        stream = landing_stream(spark, f"{work}/land", "private_client", max_files=1, pattern="*.parquet")
        start_link_stream(stream, "client_id", "lmd", f"{work}/out", f"{work}/ck")
        results.append(rows(apply_link_updates(links, read_link_updates(spark, f"{work}/out"), 2)))
    assert results[0] == results[1]
    ids = [r[0] for r in results[0]]
    assert len(ids) == len(set(ids))


def test_stream_jobs_go_on_where_they_stopped(spark, small_dir, tmp_path):
    patient = spark.read.parquet(f"{small_dir}/patient.parquet")
    tables, state = str(tmp_path / "tables"), str(tmp_path / "state")
    patient.where("id % 2 = 0").write.parquet(f"{tables}/patient.parquet")
    current_patient_stream(spark, tables, state_dir=state)
    patient.where("id % 2 = 1 OR id IS NULL").write.mode("append").parquet(f"{tables}/patient.parquet")
    got = current_patient_stream(spark, tables, state_dir=state)
    assert rows(got.select("id", "last_modified")) == rows(current_extract(patient).select("id", "last_modified"))


def test_activity_keeps_large_ids_beside_nulls(spark, tmp_path):
    # Made-up appointments; the id is too large for a floating-point number.
    big = 2 ** 53 + 1
    spark.sql(f"""SELECT * FROM VALUES (1L, {big}L, DATE'2024-01-02', false), (2L, NULL, NULL, NULL), (3L, {big}L, NULL, true)
              AS t(id, patient_id, actual_date, cancelled)""").selectExpr(
        "*", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS extract_ts", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS last_modified"
    ).write.parquet(str(tmp_path / "appointment.parquet"))
    (found,) = appointment_activity_stream(spark, str(tmp_path), state_dir=str(tmp_path / "state")).collect()
    assert tuple(found)[:4] == (big, 2, 1, 1)

"""The streamed daily run: one landed batch gives exactly the batch run."""

import glob
import os
import tempfile

from kinship.domains.patient import PATIENT_RULES
from kinship.jobs.context import open_domain
from kinship.jobs.streams import landing_stream
from kinship.plans.daily_run import run_domain
from kinship.streaming.domain_stream import read_domain_state, start_domain_stream


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_single_batch_equals_daily_run(spark, small_dir):
    d = open_domain(spark, small_dir)
    work = tempfile.mkdtemp(prefix="domain-stream-")
    os.makedirs(f"{work}/land")
    staging = tempfile.mkdtemp(prefix="landing-")
    d.tables["patient"].coalesce(1).write.mode("overwrite").parquet(staging)
    os.rename(glob.glob(f"{staging}/part-*.parquet")[0], f"{work}/land/patient-000.parquet")
    stream = landing_stream(spark, f"{work}/land", "patient", pattern="*.parquet")
    start_domain_stream(d, {"patient": stream}, f"{work}/out", f"{work}/ck", stage_touched=False)
    streamed_master = read_domain_state(spark, f"{work}/out", "patient_master")
    streamed_links = read_domain_state(spark, f"{work}/out", "patient_link")
    batch = run_domain(d.views, d.sources, d.master, d.links, PATIENT_RULES, f"{work}/batch", d.edges, d.metadata)
    assert rows(streamed_master) == rows(batch.master)
    assert rows(streamed_links) == rows(batch.links)
    # A restart finds nothing new and leaves the saved state as it was.
    start_domain_stream(d, {"patient": landing_stream(spark, f"{work}/land", "patient", pattern="*.parquet")},
                        f"{work}/out", f"{work}/ck", stage_touched=False)
    assert rows(read_domain_state(spark, f"{work}/out", "patient_master")) == rows(batch.master)


def test_incremental_metadata_equals_rebuild_across_batches(spark, small_dir):
    d = open_domain(spark, small_dir)
    patient = d.tables["patient"]
    work = tempfile.mkdtemp(prefix="domain-stream-")
    os.makedirs(f"{work}/land")
    # Two deliveries: older loads first, then the rest.
    cutoff = patient.selectExpr("percentile_approx(extract_ts, 0.6)").first()[0]
    parts = [patient.where(f"extract_ts <= timestamp_ntz'{cutoff}' OR extract_ts IS NULL"),
             patient.where(f"extract_ts > timestamp_ntz'{cutoff}'")]
    for i, part in enumerate(parts):
        staging = tempfile.mkdtemp(prefix="landing-")
        part.coalesce(1).write.mode("overwrite").parquet(staging)
        os.rename(glob.glob(f"{staging}/part-*.parquet")[0], f"{work}/land/patient-{i:03d}.parquet")
    results = []
    for incremental in (True, False):
        stream = landing_stream(spark, f"{work}/land", "patient", max_files=1, pattern="*.parquet")
        out = f"{work}/out-{incremental}"
        start_domain_stream(d, {"patient": stream}, out, f"{work}/ck-{incremental}", incremental_metadata=incremental)
        results.append((rows(read_domain_state(spark, out, "patient_master")),
                        rows(read_domain_state(spark, out, "metadata_per_uid"))))
    assert results[0] == results[1]


def test_extracts_landing_later_equal_batch_runs_over_the_same_deliveries(spark, small_dir, tmp_path):
    """Patients and old activity land first; newer activity and clients follow."""
    base = open_domain(spark, small_dir)
    late = {"appointment": "extract_ts", "assessment": "extract_ts", "private_client": "lmd"}
    parts = {"patient": [base.tables["patient"]]}
    for table, ts in late.items():
        df = base.tables[table]
        cut = df.selectExpr(f"percentile_approx({ts}, 0.6)").first()[0]
        newer = f"coalesce({ts} > timestamp_ntz'{cut}', false)"
        parts[table] = [df.where(f"NOT {newer}"), df.where(newer)]

    master, links = base.master, base.links
    for i in (0, 1):
        for table, deliveries in parts.items():
            if i < len(deliveries):
                deliveries[i].coalesce(1).write.mode("append").parquet(f"{tmp_path}/land/{table}.parquet")
        seen = {t: spark.read.parquet(f"{tmp_path}/land/{t}.parquet") for t in parts}
        d = open_domain(spark, small_dir, **seen)
        batch = run_domain(d.views, d.sources, master, links, PATIENT_RULES, f"{tmp_path}/batch-{i}", d.edges,
                           d.metadata, stage_touched=True)
        master, links = batch.master, batch.links
        streams = {t: landing_stream(spark, f"{tmp_path}/land", t) for t in parts}
        start_domain_stream(base, streams, f"{tmp_path}/out", f"{tmp_path}/ck")
        assert rows(read_domain_state(spark, f"{tmp_path}/out")) == rows(master)

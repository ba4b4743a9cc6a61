"""An incremental metadata refresh equals a full rebuild."""

from pyspark.sql import functions as F

from kinship.jobs.context import open_domain
from kinship.plans.metadata_refresh import metadata_refresh, per_source_rows

VERSIONED = ("patient", "appointment", "assessment", "assessment_type")


def test_refresh_equals_rebuild(spark, small_dir):
    d = open_domain(spark, small_dir)
    cutoff = d.tables["patient"].select(F.percentile_approx("extract_ts", 0.5)).first()[0]
    before, deltas = {}, {}
    for t in VERSIONED:
        df = d.tables[t]
        before[t] = df.where(F.col("extract_ts").isNull() | (F.col("extract_ts") <= cutoff))
        deltas[t] = df.where(F.col("extract_ts") > cutoff)
    pc = d.tables["private_client"]
    before["private_client"] = pc.where(F.col("lmd").isNull() | (F.col("lmd") <= cutoff))
    deltas["private_client"] = pc.where(F.col("lmd") > cutoff)
    # The earlier crosswalk lacks recent links and points one link elsewhere.
    links = d.links
    earlier_links = links.where(F.col("last_modified_ts").isNull() | (F.col("last_modified_ts") <= cutoff))
    earlier_links = earlier_links.withColumn(
        "patient_id", F.when(F.col("id") == F.lit(earlier_links.agg(F.min("id")).first()[0]), F.lit(-1))
        .otherwise(F.col("patient_id")))
    e = open_domain(spark, small_dir, patient_link=earlier_links, **before)
    previous = per_source_rows(e.master, e.links, e.views, e.sources, e.edges, e.metadata)
    refreshed = metadata_refresh(previous, d.master, d.links, d.views, d.sources, d.edges, d.metadata, deltas,
                                 previous_links=e.links, previous_master=e.master)
    full = per_source_rows(d.master, d.links, d.views, d.sources, d.edges, d.metadata)
    def ordered(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert ordered(refreshed) == ordered(full)
    assert previous.exceptAll(full).count() > 0  # the refresh had real work to do


def test_run_metadata_equals_metadata_build(spark, small_dir, tmp_path):
    from kinship.domains.patient import PATIENT_RULES
    from kinship.operators import metadata as md
    from kinship.plans.daily_run import run_domain

    d = open_domain(spark, small_dir)
    res = run_domain(d.views, d.sources, d.master, d.links, PATIENT_RULES, str(tmp_path / "run"), d.edges, d.metadata)
    expected, _ = md.metadata_build(res.master, res.links, d.views, d.sources, d.edges, d.metadata)

    def ordered(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert ordered(res.metadata) == ordered(expected)

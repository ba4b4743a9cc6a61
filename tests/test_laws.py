"""Laws the jobs promise, checked on the smallest tables."""

from pyspark.sql import functions as F

from kinship.jobs.context import open_domain
from kinship.operators.links import refresh_links
from kinship.operators.snapshot import current_extract, current_feed


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_link_refresh_is_idempotent(spark, small_dir):
    d = open_domain(spark, small_dir)
    once = refresh_links(d.links, d.views, d.sources)
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = refresh_links(once, d.views, d.sources)
    assert rows(twice) == rows(once)


def test_link_refresh_keeps_every_prior_link(spark, small_dir):
    d = open_domain(spark, small_dir)
    out = refresh_links(d.links, d.views, d.sources)
    prior = {r["id"]: (r["patient_id"], r["source_id"], r["uid"]) for r in d.links.collect()}
    after = {r["id"]: (r["patient_id"], r["source_id"], r["uid"]) for r in out.collect()}
    assert all(after[i] == v for i, v in prior.items())
    new_ids = set(after) - set(prior)
    assert all(i > max(prior) for i in new_ids)
    assert out.count() == len(after)


def test_current_views_keep_exactly_the_distinct_keys(spark, small_dir):
    d = open_domain(spark, small_dir)
    for table in ("patient", "appointment", "assessment", "assessment_type"):
        raw = d.tables[table]
        cur = current_extract(raw)
        assert rows(cur.select("id")) == rows(raw.select("id").distinct())
    pc = d.tables["private_client"]
    assert rows(current_feed(pc, "client_id", "lmd").select("client_id")) == rows(pc.select("client_id").distinct())


def test_stale_reextract_wins_over_newer_business_time(spark, small_dir):
    raw = open_domain(spark, small_dir).tables["patient"]
    cur = current_extract(raw).select("id", F.col("last_modified").alias("cur_lm"))
    newest_load = raw.groupBy("id").agg(F.max("extract_ts").alias("mx"))
    picked = raw.join(newest_load, "id").where(F.col("extract_ts") == F.col("mx")) \
        .groupBy("id").agg(F.max("last_modified").alias("lm"))
    mismatch = cur.join(picked, "id").where(~F.col("cur_lm").eqNullSafe(F.col("lm")))
    assert mismatch.count() == 0

"""Stored metadata is kept current and written only where it changed."""

from pyspark.sql import functions as F

from kinship.jobs.context import open_domain
from kinship.jobs.metadata import metadata_build, metadata_per_source, metadata_refresh, published_metadata
from kinship.plans.metadata_refresh import per_source_rows
from kinship.plans.stored_metadata import refresh_stored_metadata
from kinship.sources.buckets import BucketedTable


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_buckets_are_replaced_one_by_one(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), "id", buckets=5)
    assert not table.exists()
    table.replace(spark.range(100).withColumn("v", F.lit("a")))
    before, bucket = table.versions(), spark.range(1).select(table.bucket_of("id")).first()[0]
    table.replace(spark.createDataFrame([(0, "b")], "id long, v string"), [bucket])
    after = table.versions()
    assert [b for b in before if before[b] != after[b]] == [bucket] and len(after) == 5
    assert table.read([bucket]).collect() == [(0, "b")]
    table.replace(table.read().where("id < 0"), [bucket])
    assert table.read([bucket]).count() == 0 and 0 < table.read().count() < 100


def test_refresh_continues_from_what_is_stored(spark, small_dir, tmp_path):
    d, folder = open_domain(spark, small_dir), str(tmp_path)
    refresh = lambda x: refresh_stored_metadata(folder, x.master, x.links, x.views, x.sources, x.edges, x.metadata, 16)
    store = BucketedTable(spark, f"{folder}/per-source", "patient_id")
    full = rows(metadata_per_source(spark, small_dir))
    assert rows(refresh(d)) == full
    built = store.versions()
    assert rows(refresh(d)) == full and store.versions() == built  # nothing changed, nothing written

    # One visit on a day long ago is delivered, and one link is taken away.
    uid = d.links.where("source_id = 1 AND patient_id IS NOT NULL AND uid <> '1'").join(
        d.master.select(F.col("id").alias("patient_id")), "patient_id").agg(F.min("uid")).first()[0]
    visits = d.tables["appointment"]
    newest = visits.agg(F.max("extract_ts")).first()[0]
    changed = {"id": F.lit(10 ** 12), "patient_id": F.lit(int(uid)), "actual_date": F.to_date(F.lit("1990-01-01")),
               "extract_ts": F.lit(newest) + F.expr("INTERVAL 1 DAY")}
    visit = visits.limit(1).select(*[changed.get(c, F.col(c)).cast(visits.schema[c].dataType).alias(c) for c in visits.columns])
    gone = d.links.where("source_id = 2 AND patient_id IS NOT NULL").agg(F.max("id")).first()[0]
    later = open_domain(spark, small_dir, appointment=visits.unionByName(visit), patient_link=d.links.where(F.col("id") != gone))
    refreshed = rows(refresh(later))
    assert refreshed == rows(per_source_rows(later.master, later.links, later.views, later.sources, later.edges, later.metadata))
    assert refreshed != full and sum(store.versions()[b] != built[b] for b in built) <= 3

    # A row delivered earlier is corrected in place: its table is compared anew.
    corrected = visits.withColumn("actual_date", F.date_sub("actual_date", 1))
    last = open_domain(spark, small_dir, appointment=corrected)
    assert rows(refresh(last)) == rows(per_source_rows(last.master, last.links, last.views, last.sources, last.edges, last.metadata))


def test_combined_metadata_is_published(spark, small_dir, tmp_path):
    built = rows(metadata_build(spark, small_dir, str(tmp_path)))
    assert built == rows(published_metadata(spark, small_dir, str(tmp_path))) == rows(spark.table("patient_metadata"))
    assert rows(metadata_refresh(spark, small_dir, str(tmp_path))) == rows(metadata_per_source(spark, small_dir))

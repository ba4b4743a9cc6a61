"""Resolution results and ids do not depend on the number of shuffle partitions."""

from kinship.domains.patient import PATIENT_RULES
from kinship.operators.links import refresh_links
from kinship.operators.master import empty_master
from kinship.plans.daily_run import empty_links
from kinship.plans.resolve import resolve_domain
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from tests.test_resolution import A, B, SCHEMA, source


def resolve_all(spark):
    tables = TableSet(spark, "unused", {"a": spark.createDataFrame(A, SCHEMA), "b": spark.createDataFrame(B, SCHEMA)})
    views = ViewCatalog(tables, {"a": ViewDef("a", "uid", versioned=False), "b": ViewDef("b", "uid", versioned=False)})
    sources = [source(1, "a"), source(2, "b")]
    links = refresh_links(empty_links(spark), views, sources)
    master, links = resolve_domain(views, sources, empty_master(spark), links, PATIENT_RULES)
    return sorted(map(tuple, master.collect()), key=repr), sorted(map(tuple, links.collect()), key=repr)


def test_results_do_not_depend_on_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = resolve_all(spark)
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = resolve_all(spark)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven

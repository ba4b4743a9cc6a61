"""Watermark staging can skip a changed record when another source raised the
master time it compares with; staging touched links does not.  Records are
made up for the test."""

from datetime import datetime

from kinship.domains.patient import PATIENT_RULES
from kinship.operators.master import empty_master
from kinship.plans.daily_run import empty_links, run_domain
from kinship.sources.catalog import TableSet, ViewCatalog, ViewDef
from tests.test_resolution import SCHEMA, source

D = datetime(2024, 1, 1)


def day(n):
    return datetime(2024, 1, n)


def views_for(spark, a_rows, b_rows):
    tables = TableSet(spark, "unused", {"a": spark.createDataFrame(a_rows, SCHEMA),
                                        "b": spark.createDataFrame(b_rows, SCHEMA)})
    return ViewCatalog(tables, {"a": ViewDef("a", "uid", versioned=False), "b": ViewDef("b", "uid", versioned=False)})


def test_touched_links_are_restaged(spark, tmp_path):
    sources = [source(1, "a"), source(2, "b")]
    a1 = [("a1", 1, "Ann", "Lee", None, None, None, day(1)), ("a2", 2, "Bob", "Ray", None, None, None, day(1))]
    b1 = [("b1", 1, "Ann", "Lee", None, None, None, day(5))]
    first = run_domain(views_for(spark, a1, b1), sources, empty_master(spark), empty_links(spark), PATIENT_RULES,
                       str(tmp_path / "run1"))
    before = {r["uid"]: r["patient_id"] for r in first.links.collect()}
    assert before == {"a1": 1, "a2": 2, "b1": 1}
    # a1's identifier changes to master 2's; source b already raised master 1's time past it.
    a2 = [("a1", 2, "Ann", "Lee", None, None, None, day(3)), a1[1]]
    by_watermark = run_domain(views_for(spark, a2, b1), sources, first.master, first.links, PATIENT_RULES,
                              str(tmp_path / "run2w"))
    by_touch = run_domain(views_for(spark, a2, b1), sources, first.master, first.links, PATIENT_RULES,
                          str(tmp_path / "run2t"), stage_touched=True)
    assert {r["uid"]: r["patient_id"] for r in by_watermark.links.collect()}["a1"] == 1
    assert {r["uid"]: r["patient_id"] for r in by_touch.links.collect()}["a1"] == 2

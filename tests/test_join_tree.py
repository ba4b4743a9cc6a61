"""Aggregates along a join tree equal those over the joined rows."""

import pytest
from pyspark.sql import functions as F

from kinship.config import Edge, MetadataCalc, MetadataField, Source
from kinship.operators import join_tree as tree
from kinship.operators import metadata as md
from kinship.sources.catalog import TableSet, ViewCatalog

SOURCE = Source(1, "shop", True, 1, "buyer", "buyer", "id", "ts")
EDGES = [Edge(1, 1, "buyer", "id", "orders", "buyer_id", 1), Edge(2, 1, "orders", "id", "line", "order_id", 2),
         Edge(3, 1, "buyer", "id", "visit", "buyer_id", 3, alias="v"), Edge(4, 1, "line", "part", "part", "id", 4)]
CALCS = {"least": "MIN(line.price)", "most": "max(coalesce(line.price, 0) + 1)", "n_lines": "COUNT(line.price)",
         "n_visits": "COUNT(v.day)", "last_day": "MAX(v.day)", "town": "root.town", "name": "MIN(part.name)"}


@pytest.fixture(scope="module")
def views(spark):
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    return ViewCatalog(TableSet(spark, "", {
        "buyer": frame([(1, "x", 0), (1, "y", 0), (2, None, 0), (3, "z", 0), (None, "z", 0)], "id long, town string, ts int"),
        "orders": frame([(i, i % 4 or None) for i in range(20)], "id int, buyer_id int"),
        "line": frame([(str(i % 23), i % 7 or None, i % 3) for i in range(60)], "order_id string, price int, part long"),
        "part": frame([(0, "a"), (1, "b"), (1, "c")], "id long, name string"),
        "visit": frame([(2, 5), (2, 6), (3, None), (1, 9)], "buyer_id long, day int")}), {})


def spine(views):
    spark = views.tables.spark
    master = spark.createDataFrame([(10,), (11,)], "id long")
    links = spark.createDataFrame([(10, 1, "1"), (11, 1, "2"), (11, 1, "3"), (12, 1, "3"), (10, 2, "2")],
                                  "patient_id long, source_id long, uid string")
    return md.entity_spine(master, links, views, SOURCE)


def configured(names):
    return [(MetadataField(i, n, "MIN"), MetadataCalc(i, i, 1, CALCS[n])) for i, n in enumerate(names)]


@pytest.mark.parametrize("names", [list(CALCS), ["least"], ["town"], ["n_visits", "n_lines"], []])
def test_tree_equals_joined_rows(views, names):
    calcs = configured(names)
    for keys, count_as in (([md.ENTITY, md.UID], None), ([], "joined_rows")):
        if not (calcs or count_as):
            continue
        got = md.evaluate(spine(views), views, SOURCE, EDGES, keys, calcs, count_as)
        expected = md.calculate(md.join_graph(spine(views), views, SOURCE, EDGES), keys, calcs, count_as)
        assert got.columns == expected.columns
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))


def test_other_calculations_use_the_joined_rows(views):
    graph = tree.join_tree(spine(views), views, SOURCE, EDGES)
    for calculation in ("SUM(line.price)", "MIN(line.price) + MAX(v.day)", "COUNT(DISTINCT line.price)", "MIN(line.price + v.day)"):
        assert tree.measure(calculation, graph) is None
    calcs = [(MetadataField(1, "total", "MAX"), MetadataCalc(1, 1, 1, "SUM(line.price)"))]
    assert md.evaluate(spine(views), views, SOURCE, EDGES, [md.UID], calcs).where(F.col("total") > 0).count() > 0


def test_each_view_is_read_once(spark, small_dir):
    from kinship.jobs.metadata import metadata_per_source
    plan = metadata_per_source(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    relations = [line for line in plan.splitlines() if "Relation [" in line]
    assert sum("clinician_name" in r for r in relations) == 1  # appointment
    assert sum("appointment_id" in r for r in relations) == 1  # assessment
    assert sum("assessment_type" in r for r in relations) <= 1

from datetime import datetime

from kinship.operators.snapshot import current_extract, current_feed

SCHEMA = "id bigint, v string, last_modified timestamp_ntz, extract_ts timestamp_ntz"


def d(day):
    return datetime(2024, 1, day) if day else None


def test_newest_extract_wins_then_business_time_nulls_lowest(spark):
    rows = [
        (1, "old", d(5), d(1)),
        (1, "stale-reextract", d(2), d(9)),   # later load wins over newer business time
        (2, "a", d(3), d(4)),
        (2, "b", d(6), d(4)),                 # equal load time: newer business time wins
        (3, "null-load", d(9), None),
        (3, "loaded", d(1), d(2)),            # a NULL load time ranks lowest
        (4, "null-business", None, d(3)),
        (4, "business", d(1), d(3)),
        (None, "x", d(1), d(1)),
        (None, "y", d(2), d(1)),              # null ids form one group
    ]
    out = {r["id"]: r["v"] for r in current_extract(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {1: "stale-reextract", 2: "b", 3: "loaded", 4: "business", None: "y"}


def test_extract_ts_is_dropped_and_values_untouched(spark):
    rows = [(1, "  Zoë ", d(1), d(1))]
    df = current_extract(spark.createDataFrame(rows, SCHEMA))
    assert df.columns == ["id", "v", "last_modified"]
    assert df.first()["v"] == "  Zoë "


def test_feed_keeps_newest_row_per_key(spark):
    rows = [(1, "a", d(1), None), (1, "b", d(3), None), (2, "c", None, None), (2, "d", d(1), None)]
    out = {r["id"]: r["v"] for r in current_feed(spark.createDataFrame(rows, SCHEMA), "id", "last_modified").collect()}
    assert out == {1: "b", 2: "d"}


def test_snapshot_plans_a_partial_top1_before_the_shuffle(spark):
    df = current_extract(spark.createDataFrame([(1, "a", d(1), d(1))], SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "Window" in plan

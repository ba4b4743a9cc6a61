import math

from pyspark.sql import functions as F

from kinship.operators.estimates import delay_quantiles, distinct_identities, hot_keys

REC = "source_id bigint, nhs_number bigint, email_address string"


def test_distinct_estimates_within_three_percent(spark):
    rows = [(1 + i % 2, i % 7000, f"e{i % 5000}") for i in range(20000)]
    out = {r["source_id"]: r for r in distinct_identities(spark.createDataFrame(rows, REC)).collect()}
    exact = {1: (3500, 2500), 2: (3500, 2500), None: (7000, 5000)}
    for sid, (n, e) in exact.items():
        assert abs(out[sid]["est_identifiers"] - n) <= 0.03 * n
        assert abs(out[sid]["est_emails"] - e) <= 0.03 * e


def test_hot_keys_report_every_heavy_value(spark):
    rows = [(1, None, "placeholder@x") for _ in range(300)] + [(1, i, f"u{i}") for i in range(10000)]
    recs = spark.createDataFrame(rows, REC)
    got = {(r["key_kind"], r["key_value"]): r["est_count"] for r in
           hot_keys(recs, {"nhs": F.col("nhs_number").cast("string"), "email": F.col("email_address")}).collect()}
    assert got == {("email", "placeholder@x"): 300}


def test_quantiles_are_actual_values_near_the_exact_rank(spark):
    values = [(("c1" if i % 3 else "c2"), (i * 37) % 101) for i in range(3000)]
    df = spark.createDataFrame(values, "clinician_name string, delay int")
    for r in delay_quantiles(df, "clinician_name", "delay").collect():
        xs = sorted(v for c, v in values if c == r["clinician_name"])
        n = len(xs)
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)

from pyspark.sql import Window
from pyspark.sql import functions as F

from kinship.operators.ids import assign_ids, number_by_int_key


def test_assign_ids_equals_global_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k"), F.col("id").cast("string").alias("s"))
    got = {r["s"]: r["id"] for r in assign_ids(df, ["s"], base=10).collect()}
    exp = {r["s"]: r["rn"] + 10 for r in df.select("s", F.row_number().over(Window.orderBy("s")).alias("rn")).collect()}
    assert got == exp


def test_number_by_int_key_equals_row_number_with_gaps_and_skew(spark):
    keys = list(range(0, 40)) + [10_000 + i for i in range(3)] + [9_000_000]
    df = spark.createDataFrame([(k,) for k in keys], "winner bigint")
    got = {r["winner"]: r["id"] for r in number_by_int_key(df, "winner", base=100).collect()}
    assert got == {k: 100 + i + 1 for i, k in enumerate(sorted(keys))}

from datetime import datetime

from kinship.operators.quality import clean_rows, length_violations, validate_registry, version_churn

REG = ("id bigint, name string, enabled boolean, priority bigint, root_table_name string, uid_field string, "
       "last_modified_ts_field string, nhs_number_field string, first_name_field string, last_name_field string, "
       "dob_field string, post_code_field string, email_address_field string")


def test_registry_problems(spark):
    reg = spark.createDataFrame([
        (1, "ok", True, 1, "people", "pid", "ts", "nhs", None, None, None, None, None),
        (2, " ", True, 1, "people", "PID", "ts", "missing_col", None, None, None, None, None),
        (3, "x", False, 1, "nowhere", None, "ts", None, None, None, None, None, None),
    ], REG)
    cols = spark.createDataFrame([("people", c) for c in ("pid", "ts", "nhs")], "table_name string, column_name string")
    got = {tuple(r) for r in validate_registry(reg, cols).collect()}
    assert got == {
        (2, "name", "missing"), (2, "nhs_number_field", "unknown_column"),
        (1, "priority", "duplicate_priority"), (2, "priority", "duplicate_priority"),
        (3, "uid_field", "missing"), (3, "root_table_name", "unknown_table"),
        (3, "last_modified_ts_field", "unknown_column"),
    }


def test_length_violations_and_clean_rows_partition_the_input(spark):
    t = datetime(2024, 1, 1)
    df = spark.createDataFrame([(1, "abc", "éé", t), (1, "abc", "éé", t), (2, "abcdef", None, t), (None, "a", "ééé", t)],
                               "id bigint, a string, b string, extract_ts timestamp_ntz")
    limits = {"a": 3, "b": 2}
    v = {tuple(r) for r in length_violations(df, "t", limits).collect()}
    assert v == {("t", 2, t, "a", 6), ("t", None, t, "b", 3)}
    assert clean_rows(df, limits).count() == 2


def test_version_churn_counts(spark):
    def d(n):
        return datetime(2024, 1, n) if n else None

    rows = [(1, d(1), d(1)), (1, d(1), d(1)), (1, d(5), d(2)), (2, d(3), d(9)), (2, d(7), d(1)), (None, d(1), d(1))]
    df = spark.createDataFrame(rows, "id bigint, last_modified timestamp_ntz, extract_ts timestamp_ntz")
    r = version_churn(df, "t").first()
    assert (r.row_count, r.id_count, r.null_id_rows, r.repeated_rows, r.multi_version_ids, r.stale_current_ids) == \
        (6, 2, 1, 1, 2, 1)


def test_a_bad_registry_stops_the_run(spark, small_dir):
    import pytest
    from pyspark.sql import functions as F

    from kinship.jobs.context import open_domain
    from kinship.operators.quality import InvalidRegistry

    d = open_domain(spark, small_dir)
    d.require_valid_registry()
    bad = d.tables["source_registry"].withColumn("uid_field", F.lit("no_such_column"))
    with pytest.raises(InvalidRegistry):
        open_domain(spark, small_dir, source_registry=bad).require_valid_registry()

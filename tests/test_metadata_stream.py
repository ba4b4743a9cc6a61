"""Treatment dates over extracts that land in parts equal one load of everything."""

import duckdb

from kinship.jobs.oracles import oracle_queries
from kinship.jobs.streams import treatment_dates_stream


def test_late_activity_updates_its_master(spark, small_dir, tmp_path):
    land, work = f"{tmp_path}/land", f"{tmp_path}/state"
    whole = {t: spark.read.parquet(f"{small_dir}/{t}.parquet")
             for t in ("patient", "private_client", "appointment", "assessment", "patient_link", "patient_master")}
    # An invented assessment without a key, later than all others, which must not count.
    keyless = whole["assessment"].where("appointment_id IS NOT NULL").selectExpr(
        "NULL AS id", "* EXCEPT (id, actual_date)", "DATE'2099-01-01' AS actual_date")
    whole["assessment"] = whole["assessment"].unionByName(keyless)
    late = "coalesce(extract_ts > timestamp_ntz'2024-06-30', false)"
    for t, df in whole.items():
        first = df.where(f"NOT {late}") if t in ("appointment", "assessment") else df
        first.coalesce(1).write.parquet(f"{land}/{t}.parquet")

    con = duckdb.connect()
    for t in whole:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{land}/{t}.parquet/*.parquet')")

    def agree():
        got = treatment_dates_stream(spark, land, state_dir=work).collect()
        want = con.sql(oracle_queries()["treatment_dates_stream"]).fetchall()
        assert sorted(map(tuple, got)) == sorted(want)
        return want

    before = agree()
    for t in ("assessment", "appointment"):  # an assessment may land before its appointment
        whole[t].where(late).coalesce(1).write.mode("append").parquet(f"{land}/{t}.parquet")
        after = agree()
    assert sorted(map(str, before)) != sorted(map(str, after))
    assert agree() == after

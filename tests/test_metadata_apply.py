from datetime import date

from kinship.config import Source
from kinship.operators.metadata import metadata_apply

FIELDS = ["treatment_start_date", "latest_discharge_date"]


def src(i, prio):
    return Source(id=i, name=f"s{i}", enabled=True, priority=prio, root_table_name="t", root_view_name="t",
                  uid_field="u", last_modified_ts_field="ts")


def test_priority_row_and_reaggregation(spark):
    master = spark.createDataFrame([(1, date(2000, 1, 1), None), (2, None, date(2001, 1, 1)), (3, None, None)],
                                   "id bigint, treatment_start_date date, latest_discharge_date date")
    r1 = spark.createDataFrame([(1, date(2020, 5, 1), None)],
                               "patient_id bigint, treatment_start_date date, latest_discharge_date date")
    r2 = spark.createDataFrame([(1, date(2019, 1, 1)), (2, date(2021, 1, 1))], "patient_id bigint, treatment_start_date date")
    sources = [src(1, 1), src(2, 2)]
    by_priority = {r["id"]: tuple(r)[1:] for r in metadata_apply(master, {1: r1, 2: r2}, sources, FIELDS).collect()}
    # Master 1 takes source 1's whole row (NULL discharge included); master 2 only has source 2, which lacks
    # the discharge field; master 3 has no metadata and keeps its values.
    assert by_priority == {1: (date(2020, 5, 1), None), 2: (date(2021, 1, 1), None), 3: (None, None)}
    methods = {"treatment_start_date": "MIN", "latest_discharge_date": "MAX"}
    merged = {r["id"]: tuple(r)[1:] for r in
              metadata_apply(master, {1: r1, 2: r2}, sources, FIELDS, methods).collect()}
    assert merged == {1: (date(2019, 1, 1), None), 2: (date(2021, 1, 1), None), 3: (None, None)}

"""A domain defined by configuration, over invented staff records, and plain
columns as metadata calculations."""

import datetime as dt
import json

import pytest

from kinship.config import MetadataCalc, MetadataField
from kinship.domains.definition import EMPLOYEE, load_domain
from kinship.jobs.resolution import configured_domain_run
from kinship.operators.metadata import calculate
from kinship.plans.daily_run import with_link_counts
from kinship.sources.catalog import TableSet

T = dt.datetime


def feeds(spark, payroll, agency):
    return TableSet(spark, "unused", {
        "payroll": spark.createDataFrame(payroll, "employee_id long, staff_number long, last_name string, "
                                                  "email_address string, last_modified timestamp_ntz, "
                                                  "extract_ts timestamp_ntz"),
        "agency": spark.createDataFrame(agency, "worker_id long, staff_number long, surname string, email string, "
                                                "site_code string, changed_at timestamp_ntz")})


def staff(result):
    df = with_link_counts(result.master, result.links)
    return {r["staff_number"]: (r["id"], r["surname"], r["work_email"], r["site"], r["links"]) for r in df.collect()}


def test_employees_resolve_and_the_next_run_continues(spark, tmp_path):
    domain = load_domain(EMPLOYEE)
    payroll = [(1, 50, "Old", "o@x.example", T(2024, 1, 1), T(2024, 1, 2)),
               (1, 50, "Hall", None, T(2024, 2, 1), T(2024, 2, 2)),
               (2, None, "Nobody", None, T(2024, 1, 1), T(2024, 1, 2))]
    agency = [(9, 50, None, "h@y.example", "North", T(2024, 3, 1)), (8, 60, "Ivy", None, "South", None)]
    first = staff(configured_domain_run(spark, feeds(spark, payroll, agency), domain, str(tmp_path)))
    assert {k: v[1:] for k, v in first.items()} == {50: ("Hall", "h@y.example", "North", 2), 60: ("Ivy", None, "South", 1)}

    payroll.append((3, 70, "Joy", None, T(2024, 4, 1), T(2024, 4, 2)))
    second = staff(configured_domain_run(spark, feeds(spark, payroll, agency), domain, str(tmp_path)))
    assert {k: second[k] for k in first} == first
    assert second[70][1:] == ("Joy", None, None, 1)


def test_rules_name_every_field(tmp_path):
    definition = json.loads(EMPLOYEE.read_text())
    definition["rules"][0]["carry"].remove("site")
    path = tmp_path / "domain.json"
    path.write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="staff_number"):
        load_domain(path)


def test_plain_columns_are_further_grouping_keys(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "a", 5), (1, "b", 7), (2, None, None)], "k long, c string, n long")

    def calc(i, name, expression):
        return MetadataField(i, name, "MAX"), MetadataCalc(i, i, 1, expression)

    both = calculate(df, ["k"], [calc(1, "top", "MAX(n)"), calc(2, "plain", "upper(c)")])
    assert both.columns == ["k", "top", "plain"]
    assert sorted(map(tuple, both.collect()), key=repr) == [(1, 5, "A"), (1, 7, "B"), (2, None, None)]
    assert sorted(map(tuple, calculate(df, ["k"], [calc(2, "plain", "c")]).collect()), key=repr) == [
        (1, "a"), (1, "b"), (2, None)]

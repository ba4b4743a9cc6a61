from datetime import date, datetime

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from kinship.functions import masks
from kinship.operators.masking import mask_table, with_tags

DELIMS = set(" \t\n\r\x0b\x0c") | set("!\"#$%&()*+,-./:;<>?@[\\]^_{|}~")


def initial_model(s):
    """Plain-Python statement of the initial mask."""
    if s is None:
        return None
    out, start = [], True
    for ch in s:
        c = ch.upper() if start else ch.lower()
        start = ch in DELIMS
        out.append("*" if ("a" <= c <= "z" or "0" <= c <= "9") else c)
    return "".join(out)


def run(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_initial_mask_cases(spark):
    # Names, emails and post codes here are made up for the test.
    got = run(spark, ["mary-JANE o'neil", "a.b@x.com", "SW1A 1AA", None, "Zoë", "x=y`z", "ßa"], masks.mask_string_initial)
    assert got == ["M***-J*** O'****", "A.B@X.C**", "S*** ***", None, "Z*ë", "X=*`*", "ß*"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ09 -'.=`@ëÉ", max_size=12), min_size=1, max_size=8))
def test_initial_mask_matches_model(spark, values):
    assert run(spark, values, masks.mask_string_initial) == [initial_model(v) for v in values]


def test_keep_length_cases(spark):
    got = run(spark, [9434765919, 123, 42, 7, 0, -123, None], masks.mask_number_keep_length, "bigint")
    assert got == [9000000009, 103, 40, 70, 0, -3, None]


def test_default_masks_replace_nulls_too(spark):
    assert run(spark, ["P1", None], masks.mask_string_default) == ["***MASKED***"] * 2
    assert run(spark, [123, None], masks.mask_number_zero, "bigint") == [0, 0]
    assert run(spark, [date(2000, 5, 6), None], masks.mask_date, "date") == [date(1900, 1, 1)] * 2
    ts = run(spark, [datetime(2020, 1, 1, 3), None], masks.mask_timestamp, "timestamp_ntz")
    assert ts == [datetime(1900, 1, 1)] * 2


def _master(spark):
    # A made-up golden record for the test.
    return spark.createDataFrame(
        [(1, 4123456789, "Ann", date(1980, 1, 1), datetime(2024, 1, 1), True)],
        "id bigint, nhs_number bigint, first_name string, dob date, last_modified_ts timestamp_ntz, flag boolean")


TAGS = {"nhs_number": "DEFAULT_KEEPLENGTH", "first_name": "DEFAULT_FIRSTNAME", "dob": "DEFAULT_DATE",
        "last_modified_ts": "DEFAULT"}


def test_reader_without_bypass_sees_masks(spark):
    r = mask_table(_master(spark), TAGS, "ANALYST").first()
    assert (r.nhs_number, r.first_name, r.dob, r.last_modified_ts, r.flag) == (
        4000000009, "***MASKED***", date(1900, 1, 1), datetime(1900, 1, 1), True)


def test_bypass_roles_are_per_type(spark):
    r = mask_table(_master(spark), TAGS, "UNMASKED_TEXT").first()
    assert r.first_name == "Ann" and r.nhs_number == 4000000009
    r = mask_table(_master(spark), TAGS, "UNMASKED_VALUES").first()
    assert r.first_name == "***MASKED***" and r.nhs_number == 4123456789 and r.dob == date(1980, 1, 1)
    r = mask_table(_master(spark), TAGS, "SOMEONE", database_roles={"UNMASKED_LOADER"}).first()
    assert r.nhs_number == 4123456789 and r.last_modified_ts == datetime(1900, 1, 1)


def test_tags_from_schema_metadata_and_unknown_tags(spark):
    tagged = with_tags(_master(spark), {"first_name": "DEFAULT"})
    assert mask_table(tagged, role="ANALYST").first().first_name == "***MASKED***"
    with pytest.raises(ValueError):
        mask_table(_master(spark), {"first_name": "SECRET"}, "ANALYST")

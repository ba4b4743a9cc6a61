"""Plan shape of the batch jobs: no Python in the row path, no cartesian or
nested-loop joins, and filters pushed into the Parquet scans."""

import pytest

from kinship.jobs.catalog import JOBS

# Jobs that run actions while building (writes, streams, lineage cuts) are
# covered by their own tests; these build a lazy plan only.
LAZY = ["current_patient", "current_private_client", "canonical_records", "unmatchable_records", "match_identifier",
        "match_name_dob_postcode", "match_email_dob", "pool_residual", "create_by_identifier",
        "create_by_name_dob_postcode", "create_by_email_dob", "source_watermark", "stage_changes",
        "master_survivorship", "golden_record_sources", "entity_appointment_metrics", "unassigned_backlog",
        "filtered_new_records", "crosswalk_summary", "master_link_counts", "orphaned_masters",
        "link_integrity_report", "cross_source_overlap", "identifier_conflicts", "duplicate_identifier_masters",
        "masked_master_read", "masked_patient_extract", "source_totals", "metadata_per_source",
        "approx_distinct_identities", "approx_hot_match_keys", "approx_appointment_delay_quantiles",
        "extract_version_churn", "extract_profile"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [n for n in LAZY if n in JOBS])
def test_no_python_or_cross_joins(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(JOBS["duplicate_identifier_masters"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(nhs_number)]" in text
    assert "ReadSchema: struct<id:bigint,nhs_number:bigint>" in text


def test_current_view_limits_before_the_shuffle(spark, small_dir):
    text = plan_text(JOBS["current_patient"](spark, small_dir))
    assert "WindowGroupLimit" in text

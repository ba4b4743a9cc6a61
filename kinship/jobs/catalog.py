"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from kinship.jobs import care, crosswalk, estimates, identity, linkage, masking, metadata, quality, resolution, snapshots, stewardship, streams

JOBS = {
    "current_patient": snapshots.current_patient,
    "current_appointment": snapshots.current_appointment,
    "current_assessment": snapshots.current_assessment,
    "current_assessment_type": snapshots.current_assessment_type,
    "current_private_client": snapshots.current_private_client,
    "extract_landing_validation": quality.extract_landing_validation,
    "source_config_validate": quality.source_config_validate,
    "extract_version_churn": quality.extract_version_churn,
    "extract_profile": quality.extract_profile,
    "link_refresh": crosswalk.link_refresh,
    "first_load_resolution": resolution.first_load_resolution,
    "resolve_domain": resolution.resolve_domain,
    "resolve_source": resolution.resolve_source,
    "daily_domain_run": resolution.daily_domain_run,
    "domain_run_replay": resolution.domain_run_replay,
    "merge_duplicate_masters": stewardship.merge_duplicate_masters,
    "retention_purge": stewardship.retention_purge,
    "subject_care_dataset": stewardship.subject_care_dataset,
    "death_date_write_back": stewardship.death_date_write_back,
    "master_migrate": resolution.master_migrate,
    "metadata_build": metadata.metadata_build,
    "metadata_write_back": metadata.metadata_write_back,
    "metadata_refresh": metadata.metadata_refresh,
    "metadata_per_source": metadata.metadata_per_source,
    "source_totals": metadata.source_totals,
    "source_counts": metadata.source_counts,
    "masked_master_read": masking.masked_master_read,
    "masked_patient_extract": masking.masked_patient_extract,
    "mask_string_initial": masking.mask_string_initial,
    "mask_number_zero": masking.mask_number_zero,
    "mask_timestamp": masking.mask_timestamp,
    "canonical_records": identity.canonical_records,
    "unmatchable_records": identity.unmatchable_records,
    "source_watermark": identity.source_watermark,
    "stage_changes": identity.stage_changes,
    "match_identifier": identity.match_identifier,
    "match_name_dob_postcode": identity.match_name_dob_postcode,
    "match_email_dob": identity.match_email_dob,
    "master_survivorship": identity.master_survivorship,
    "pool_residual": identity.pool_residual,
    "create_by_identifier": identity.create_by_identifier,
    "create_by_name_dob_postcode": identity.create_by_name_dob_postcode,
    "create_by_email_dob": identity.create_by_email_dob,
    "golden_record_sources": crosswalk.golden_record_sources,
    "entity_appointment_metrics": crosswalk.entity_appointment_metrics,
    "unassigned_backlog": crosswalk.unassigned_backlog,
    "filtered_new_records": crosswalk.filtered_new_records,
    "approx_distinct_identities": estimates.approx_distinct_identities,
    "approx_hot_match_keys": estimates.approx_hot_match_keys,
    "approx_appointment_delay_quantiles": estimates.approx_appointment_delay_quantiles,
    "duplicate_master_clusters": estimates.duplicate_master_clusters,
    "probabilistic_client_linkage": linkage.probabilistic_client_linkage,
    "appointment_identity_as_of": care.appointment_identity_as_of,
    "episode_domain_resolution": care.episode_domain_resolution,
    "link_withdrawal": stewardship.link_withdrawal,
    "parallel_run_comparison": resolution.parallel_run_comparison,
    "golden_record_history": crosswalk.golden_record_history,
    "identifier_veto_matches": crosswalk.identifier_veto_matches,
    "crosswalk_summary": crosswalk.crosswalk_summary,
    "master_link_counts": crosswalk.master_link_counts,
    "duplicate_identifier_masters": crosswalk.duplicate_identifier_masters,
    "orphaned_masters": crosswalk.orphaned_masters,
    "link_integrity_report": crosswalk.link_integrity_report,
    "cross_source_overlap": crosswalk.cross_source_overlap,
    "identifier_conflicts": crosswalk.identifier_conflicts,
    "source_freshness": crosswalk.source_freshness,
    "current_patient_stream": streams.current_patient_stream,
    "client_link_stream": streams.client_link_stream,
    "appointment_activity_stream": streams.appointment_activity_stream,
    "treatment_dates_stream": streams.treatment_dates_stream,
    "run_domain_stream": streams.run_domain_stream,
    "identity_stream": streams.identity_stream,
}

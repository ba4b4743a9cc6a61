-- The saved master carried into the current schema with defaults for new columns.
SELECT id, nhs_number, first_name, last_name, dob, post_code, email_address, treatment_start_date, latest_discharge_date,
  child_retention_date, adult_retention_date, NULL::BIGINT AS age_at_treatment_start, false AS is_deceased, NULL::VARCHAR AS date_of_death,
  true AS is_mental_health_record, false AS legal_hold, NULL::VARCHAR AS category, last_modified_ts, last_modified_by,
  NULL::TIMESTAMP AS metadata_last_modified_ts
FROM patient_master

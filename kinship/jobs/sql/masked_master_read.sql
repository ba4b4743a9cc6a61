-- Golden records as a reader without bypass roles sees them.
SELECT id,
  CASE WHEN nhs_number IS NULL THEN NULL
       WHEN length(CAST(nhs_number AS VARCHAR)) <= 2 THEN CAST(left(CAST(nhs_number AS VARCHAR), 1) || '0' AS BIGINT)
       ELSE CAST(left(CAST(nhs_number AS VARCHAR), 1) || repeat('0', length(CAST(nhs_number AS VARCHAR)) - 2) || right(CAST(nhs_number AS VARCHAR), 1) AS BIGINT) END AS nhs_number,
  '***MASKED***' AS first_name, '***MASKED***' AS last_name, DATE '1900-01-01' AS dob, '***MASKED***' AS post_code, '***MASKED***' AS email_address,
  treatment_start_date, latest_discharge_date, child_retention_date, adult_retention_date, age_at_treatment_start, is_deceased, date_of_death,
  is_mental_health_record, legal_hold, category, last_modified_ts, last_modified_by, metadata_last_modified_ts
FROM patient_master

-- Matchable records that no master matches under any rule.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1), rec AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address FROM cp WHERE id IS NOT NULL UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, nnn, forename, surname, dob, post_code, email FROM cc WHERE client_id IS NOT NULL)
SELECT r.* FROM rec r
WHERE NOT (r.nhs_number IS NULL AND (r.first_name IS NULL OR r.last_name IS NULL OR r.dob IS NULL OR r.post_code IS NULL) AND (r.email_address IS NULL OR r.dob IS NULL))
  AND NOT EXISTS (SELECT 1 FROM patient_master m WHERE m.nhs_number = r.nhs_number)
  AND NOT EXISTS (SELECT 1 FROM patient_master m WHERE m.first_name = r.first_name AND m.last_name = r.last_name AND m.dob = r.dob AND m.post_code = r.post_code)
  AND NOT EXISTS (SELECT 1 FROM patient_master m WHERE m.email_address = r.email_address AND m.dob = r.dob)

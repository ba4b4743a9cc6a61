-- Unassigned links with the reason each stays unresolved.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1), rec AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address FROM cp WHERE id IS NOT NULL UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, nnn, forename, surname, dob, post_code, email FROM cc WHERE client_id IS NOT NULL)
SELECT l.id AS link_id, l.source_id, l.uid,
  CASE WHEN l.uid IS NULL OR r.uid IS NULL THEN 'no_record'
       WHEN r.nhs_number IS NULL AND (r.first_name IS NULL OR r.last_name IS NULL OR r.dob IS NULL OR r.post_code IS NULL) AND (r.email_address IS NULL OR r.dob IS NULL) THEN 'unmatchable'
       WHEN r.nhs_number IS NULL AND r.email_address IS NOT NULL AND r.dob IS NOT NULL
            AND (r.first_name IS NULL OR r.last_name IS NULL OR r.post_code IS NULL)
            AND NOT (r.first_name IS NULL AND r.last_name IS NULL AND r.post_code IS NULL) THEN 'partial_identity'
       ELSE 'pending' END AS reason
FROM patient_link l LEFT JOIN rec r ON r.source_id = l.source_id AND r.uid = l.uid
WHERE l.patient_id IS NULL

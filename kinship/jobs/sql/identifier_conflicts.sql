-- Records matching a master by name or email rules while both identifiers differ.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1), rec AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address FROM cp WHERE id IS NOT NULL UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, nnn, forename, surname, dob, post_code, email FROM cc WHERE client_id IS NOT NULL)
SELECT r.source_id, r.uid, m.id AS patient_id, 2 AS rule, r.nhs_number AS record_nhs, m.nhs_number AS master_nhs
FROM rec r JOIN patient_master m ON r.first_name = m.first_name AND r.last_name = m.last_name AND r.dob = m.dob AND r.post_code = m.post_code
WHERE r.nhs_number <> m.nhs_number
UNION ALL
SELECT r.source_id, r.uid, m.id, 3, r.nhs_number, m.nhs_number
FROM rec r JOIN patient_master m ON r.email_address = m.email_address AND r.dob = m.dob
WHERE r.nhs_number <> m.nhs_number

-- Source records behind each master with the count of disagreeing identity fields.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1), rec AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address FROM cp WHERE id IS NOT NULL UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, nnn, forename, surname, dob, post_code, email FROM cc WHERE client_id IS NOT NULL)
SELECT l.id AS link_id, l.patient_id, l.source_id, l.uid, r.last_modified_ts, r.nhs_number, r.first_name, r.last_name, r.dob, r.post_code, r.email_address,
  (coalesce(r.nhs_number <> m.nhs_number, false)::INT + coalesce(r.first_name <> m.first_name, false)::INT
   + coalesce(r.last_name <> m.last_name, false)::INT + coalesce(r.dob <> m.dob, false)::INT
   + coalesce(r.post_code <> m.post_code, false)::INT + coalesce(r.email_address <> m.email_address, false)::INT) AS differing_fields
FROM patient_link l JOIN patient_master m ON m.id = l.patient_id JOIN rec r ON r.source_id = l.source_id AND r.uid = l.uid

-- Masters refreshed from the newest matchable priority-1 record with the same identifier, when strictly newer.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1),
r AS (SELECT CAST(id AS VARCHAR) AS uid, last_modified AS ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address
      FROM cp WHERE id IS NOT NULL),
ok AS (SELECT * FROM r WHERE NOT (nhs_number IS NULL AND (first_name IS NULL OR last_name IS NULL OR dob IS NULL OR post_code IS NULL) AND (email_address IS NULL OR dob IS NULL))),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY ts DESC NULLS LAST, uid) AS rn FROM ok WHERE nhs_number IS NOT NULL) WHERE rn = 1)
SELECT m.id,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.nhs_number, m.nhs_number) ELSE m.nhs_number END AS nhs_number,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.first_name, m.first_name) ELSE m.first_name END AS first_name,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.last_name, m.last_name) ELSE m.last_name END AS last_name,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.dob, m.dob) ELSE m.dob END AS dob,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.post_code, m.post_code) ELSE m.post_code END AS post_code,
       CASE WHEN b.ts > m.last_modified_ts THEN coalesce(b.email_address, m.email_address) ELSE m.email_address END AS email_address,
       CASE WHEN b.ts > m.last_modified_ts THEN b.ts ELSE m.last_modified_ts END AS last_modified_ts,
       CASE WHEN b.ts > m.last_modified_ts THEN 'resolve:trust_patient' ELSE m.last_modified_by END AS last_modified_by
FROM patient_master m LEFT JOIN best b ON b.nhs_number = m.nhs_number

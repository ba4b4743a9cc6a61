-- One new master per (first, last, dob, post code) among identifier-less admitted records.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1),
r AS (SELECT CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address
      FROM cp WHERE id IS NOT NULL AND date_of_death IS NULL)
SELECT first_name, last_name, dob, post_code, NULL::BIGINT AS nhs_number, email_address, last_modified_ts
FROM (SELECT *, row_number() OVER (PARTITION BY first_name, last_name, dob, post_code ORDER BY last_modified_ts DESC NULLS LAST, uid) AS rn
      FROM r WHERE nhs_number IS NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND dob IS NOT NULL AND post_code IS NOT NULL)
WHERE rn = 1

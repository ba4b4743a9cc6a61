-- One new master per identifier among admitted, matchable priority-1 records, from the newest record.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1),
r AS (SELECT CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address
      FROM cp WHERE id IS NOT NULL AND date_of_death IS NULL)
SELECT nhs_number, first_name, last_name, dob, post_code, email_address, last_modified_ts
FROM (SELECT *, row_number() OVER (PARTITION BY nhs_number ORDER BY last_modified_ts DESC NULLS LAST, uid) AS rn FROM r WHERE nhs_number IS NOT NULL)
WHERE rn = 1

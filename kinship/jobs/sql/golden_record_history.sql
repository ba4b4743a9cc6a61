-- Identity versions of each master: runs whose six identity fields differ from the run before.
WITH one AS (SELECT * FROM patient_master_run WHERE run_ts IS NOT NULL AND patient_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY run_ts, patient_id ORDER BY id DESC) = 1),
before AS (SELECT *, row_number() OVER w AS place,
    concat_ws(',', CASE WHEN nhs_number IS DISTINCT FROM lag(nhs_number) OVER w THEN 'nhs_number' END,
      CASE WHEN first_name IS DISTINCT FROM lag(first_name) OVER w THEN 'first_name' END,
      CASE WHEN last_name IS DISTINCT FROM lag(last_name) OVER w THEN 'last_name' END,
      CASE WHEN dob IS DISTINCT FROM lag(dob) OVER w THEN 'dob' END,
      CASE WHEN post_code IS DISTINCT FROM lag(post_code) OVER w THEN 'post_code' END,
      CASE WHEN email_address IS DISTINCT FROM lag(email_address) OVER w THEN 'email_address' END) AS changed
  FROM one WINDOW w AS (PARTITION BY patient_id ORDER BY run_ts))
SELECT patient_id, row_number() OVER v AS version, run_ts, lead(run_ts) OVER v AS next_run_ts,
       CASE WHEN place > 1 THEN changed END AS changed_fields,
       nhs_number, first_name, last_name, dob, post_code, email_address, last_modified_ts, last_modified_by
FROM before WHERE place = 1 OR changed <> '' WINDOW v AS (PARTITION BY patient_id ORDER BY run_ts)

-- Rows, nulls and exact distinct values per column of the person sources.
SELECT 'patient' AS table_name, 'id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) AS null_count, count(DISTINCT id) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'nhs_number' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nhs_number IS NULL) AS null_count, count(DISTINCT nhs_number) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'first_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(DISTINCT first_name) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'last_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(DISTINCT last_name) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'date_of_birth' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_count, count(DISTINCT date_of_birth) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'date_of_death' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE date_of_death IS NULL) AS null_count, count(DISTINCT date_of_death) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'post_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE post_code IS NULL) AS null_count, count(DISTINCT post_code) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'email_address' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email_address IS NULL) AS null_count, count(DISTINCT email_address) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'last_modified' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE last_modified IS NULL) AS null_count, count(DISTINCT last_modified) AS distinct_count FROM patient
UNION ALL
SELECT 'patient' AS table_name, 'extract_ts' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE extract_ts IS NULL) AS null_count, count(DISTINCT extract_ts) AS distinct_count FROM patient
UNION ALL
SELECT 'private_client' AS table_name, 'client_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE client_id IS NULL) AS null_count, count(DISTINCT client_id) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'lmd' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE lmd IS NULL) AS null_count, count(DISTINCT lmd) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'nnn' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE nnn IS NULL) AS null_count, count(DISTINCT nnn) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'forename' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE forename IS NULL) AS null_count, count(DISTINCT forename) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'surname' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE surname IS NULL) AS null_count, count(DISTINCT surname) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'dob' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE dob IS NULL) AS null_count, count(DISTINCT dob) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'post_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE post_code IS NULL) AS null_count, count(DISTINCT post_code) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, count(DISTINCT email) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'site_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE site_code IS NULL) AS null_count, count(DISTINCT site_code) AS distinct_count FROM private_client
UNION ALL
SELECT 'private_client' AS table_name, 'insurer' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE insurer IS NULL) AS null_count, count(DISTINCT insurer) AS distinct_count FROM private_client

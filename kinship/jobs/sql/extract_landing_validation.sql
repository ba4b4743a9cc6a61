-- Values longer than their declared column length, one row per row and column.
SELECT 'patient' AS table_name, id, extract_ts, 'first_name' AS column_name, length(first_name)::INT AS value_length FROM patient WHERE length(first_name) > 255
UNION ALL SELECT 'patient', id, extract_ts, 'last_name', length(last_name)::INT FROM patient WHERE length(last_name) > 255
UNION ALL SELECT 'patient', id, extract_ts, 'post_code', length(post_code)::INT FROM patient WHERE length(post_code) > 10
UNION ALL SELECT 'patient', id, extract_ts, 'email_address', length(email_address)::INT FROM patient WHERE length(email_address) > 500
UNION ALL SELECT 'appointment', id, extract_ts, 'clinician_name', length(clinician_name)::INT FROM appointment WHERE length(clinician_name) > 1000
UNION ALL SELECT 'assessment_type', id, extract_ts, 'assessment_type', length(assessment_type)::INT FROM assessment_type WHERE length(assessment_type) > 100
UNION ALL SELECT 'assessment_type', id, extract_ts, 'assessment_description', length(assessment_description)::INT FROM assessment_type WHERE length(assessment_description) > 1000

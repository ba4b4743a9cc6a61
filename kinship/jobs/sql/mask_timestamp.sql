-- Tagged link timestamps show the start of 1900.
SELECT id, TIMESTAMP '1900-01-01 00:00:00' AS last_modified_ts FROM patient_link

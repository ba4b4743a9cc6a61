-- Masters that no link points to.
SELECT id, nhs_number, last_modified_ts, last_modified_by FROM patient_master m
WHERE NOT EXISTS (SELECT 1 FROM patient_link l WHERE l.patient_id = m.id)

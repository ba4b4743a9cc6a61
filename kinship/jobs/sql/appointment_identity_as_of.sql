-- Attended appointments with the identity that the latest run on or before the day had saved.
WITH current AS (SELECT * FROM appointment WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
owned AS (SELECT DISTINCT uid, patient_id FROM patient_link WHERE source_id = 1 AND patient_id IS NOT NULL),
wanted AS (SELECT a.id AS appointment_id, o.patient_id, a.actual_date
           FROM current a LEFT JOIN owned o ON o.uid = CAST(a.patient_id AS VARCHAR)
           WHERE a.actual_date IS NOT NULL AND a.cancelled IS DISTINCT FROM true)
SELECT w.appointment_id, w.patient_id, w.actual_date, r.run_ts, r.nhs_number, r.first_name, r.last_name, r.dob, r.post_code, r.email_address
FROM wanted w LEFT JOIN patient_master_run r ON r.patient_id = w.patient_id AND CAST(r.run_ts AS DATE) <= w.actual_date
QUALIFY row_number() OVER (PARTITION BY w.appointment_id, w.patient_id ORDER BY r.run_ts DESC NULLS LAST, r.id DESC) = 1

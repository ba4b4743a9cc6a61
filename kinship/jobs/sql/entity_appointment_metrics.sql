-- Per master with a priority-1 link: appointments, attendance, assessments and clinicians.
WITH ca AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM appointment) WHERE rn = 1),
cs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM assessment) WHERE rn = 1),
lk AS (SELECT DISTINCT patient_id, uid FROM patient_link WHERE source_id = 1 AND uid IS NOT NULL AND patient_id IN (SELECT id FROM patient_master)
       AND uid IN (SELECT CAST(id AS VARCHAR) FROM patient)),
ap AS (SELECT lk.patient_id AS master_id, ca.* FROM lk LEFT JOIN ca ON CAST(ca.patient_id AS VARCHAR) = lk.uid)
SELECT master_id AS patient_id, count(DISTINCT id) AS appointments,
       count(DISTINCT id) FILTER (WHERE actual_date IS NOT NULL AND NOT coalesce(cancelled, false)) AS attended,
       count(DISTINCT id) FILTER (WHERE cancelled) AS cancelled,
       min(actual_date) AS first_actual_date, max(actual_date) AS last_actual_date,
       (SELECT count(DISTINCT cs.id) FROM cs WHERE cs.appointment_id IN (SELECT a2.id FROM ap a2 WHERE a2.master_id = ap.master_id)) AS assessments,
       count(DISTINCT clinician_name) AS clinicians
FROM ap GROUP BY master_id

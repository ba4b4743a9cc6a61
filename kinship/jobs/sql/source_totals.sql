-- Per source: joined rows and calculations over all linked records.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), ca AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM appointment) WHERE rn = 1), cs AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM assessment) WHERE rn = 1), ct AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM assessment_type) WHERE rn = 1)
SELECT 1::BIGINT AS source_id, count(*) AS joined_rows, min(ca.actual_date) AS treatment_start_date, max(cs.actual_date) AS latest_discharge_date
FROM patient_link l JOIN cp ON CAST(cp.id AS VARCHAR) = l.uid
LEFT JOIN ca ON ca.patient_id = cp.id LEFT JOIN cs ON cs.appointment_id = ca.id LEFT JOIN ct ON ct.id = cs.assessment_type_id
WHERE l.source_id = 1 AND l.patient_id IN (SELECT id FROM patient_master)
UNION ALL
SELECT 2::BIGINT, count(*), min(CAST(pc.lmd AS DATE)), NULL::DATE
FROM patient_link l JOIN private_client pc ON CAST(pc.client_id AS VARCHAR) = l.uid
WHERE l.source_id = 2 AND l.patient_id IN (SELECT id FROM patient_master)

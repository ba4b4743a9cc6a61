-- Per-source metadata rolled up per master, combined by a distinct union.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), ca AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM appointment) WHERE rn = 1), cs AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM assessment) WHERE rn = 1),
s1 AS (SELECT l.patient_id, l.uid, min(ca.actual_date) AS treatment_start_date, max(cs.actual_date) AS latest_discharge_date
       FROM patient_link l JOIN cp ON CAST(cp.id AS VARCHAR) = l.uid
       LEFT JOIN ca ON ca.patient_id = cp.id LEFT JOIN cs ON cs.appointment_id = ca.id
       WHERE l.source_id = 1 AND l.patient_id IN (SELECT id FROM patient_master)
       GROUP BY l.patient_id, l.uid),
s2 AS (SELECT l.patient_id, l.uid, min(CAST(pc.lmd AS DATE)) AS treatment_start_date, NULL::DATE AS latest_discharge_date
       FROM patient_link l JOIN private_client pc ON CAST(pc.client_id AS VARCHAR) = l.uid
       WHERE l.source_id = 2 AND l.patient_id IN (SELECT id FROM patient_master)
       GROUP BY l.patient_id, l.uid)
SELECT patient_id, min(treatment_start_date) AS treatment_start_date, max(latest_discharge_date) AS latest_discharge_date FROM s1 GROUP BY patient_id
UNION
SELECT patient_id, min(treatment_start_date), NULL::DATE FROM s2 GROUP BY patient_id

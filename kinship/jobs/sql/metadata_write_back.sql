-- Masters take both metadata fields from the highest-priority source with a row for them.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), ca AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM appointment) WHERE rn = 1), cs AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM assessment) WHERE rn = 1),
s1 AS (SELECT l.patient_id, l.uid, min(ca.actual_date) AS treatment_start_date, max(cs.actual_date) AS latest_discharge_date
       FROM patient_link l JOIN cp ON CAST(cp.id AS VARCHAR) = l.uid
       LEFT JOIN ca ON ca.patient_id = cp.id LEFT JOIN cs ON cs.appointment_id = ca.id
       WHERE l.source_id = 1 AND l.patient_id IN (SELECT id FROM patient_master)
       GROUP BY l.patient_id, l.uid),
s2 AS (SELECT l.patient_id, l.uid, min(CAST(pc.lmd AS DATE)) AS treatment_start_date, NULL::DATE AS latest_discharge_date
       FROM patient_link l JOIN private_client pc ON CAST(pc.client_id AS VARCHAR) = l.uid
       WHERE l.source_id = 2 AND l.patient_id IN (SELECT id FROM patient_master)
       GROUP BY l.patient_id, l.uid),
r1 AS (SELECT patient_id, min(treatment_start_date) AS tsd, max(latest_discharge_date) AS ldd FROM s1 GROUP BY patient_id),
r2 AS (SELECT patient_id, min(treatment_start_date) AS tsd, NULL::DATE AS ldd FROM s2 GROUP BY patient_id),
pick AS (SELECT patient_id, tsd, ldd FROM r1 UNION ALL SELECT patient_id, tsd, ldd FROM r2 WHERE patient_id NOT IN (SELECT patient_id FROM r1))
SELECT m.id, m.nhs_number, m.first_name, m.last_name, m.dob, m.post_code, m.email_address,
  CASE WHEN p.patient_id IS NOT NULL THEN p.tsd ELSE m.treatment_start_date END AS treatment_start_date,
  CASE WHEN p.patient_id IS NOT NULL THEN p.ldd ELSE m.latest_discharge_date END AS latest_discharge_date,
  m.child_retention_date, m.adult_retention_date, m.age_at_treatment_start, m.is_deceased, m.date_of_death, m.is_mental_health_record,
  m.legal_hold, m.category, m.last_modified_ts, m.last_modified_by, m.metadata_last_modified_ts
FROM patient_master m LEFT JOIN pick p ON p.patient_id = m.id

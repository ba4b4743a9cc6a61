-- Treatment dates of masters: from their patients' care, else from their private client records.
WITH p AS (FROM patient WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
a AS (FROM appointment WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
s AS (FROM assessment WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
t AS (SELECT l.patient_id AS id, min(a.actual_date) AS started, max(s.actual_date) AS discharged
      FROM patient_link l JOIN p ON l.uid = CAST(p.id AS VARCHAR)
      LEFT JOIN a ON a.patient_id = p.id LEFT JOIN s ON s.appointment_id = a.id
      WHERE l.source_id = 1 GROUP BY ALL),
c AS (SELECT l.patient_id AS id, min(CAST(k.lmd AS DATE)) AS started
      FROM patient_link l JOIN private_client k ON l.uid = CAST(k.client_id AS VARCHAR)
      WHERE l.source_id = 2 GROUP BY ALL)
SELECT m.id,
  CASE WHEN t.id IS NOT NULL THEN t.started WHEN c.id IS NOT NULL THEN c.started ELSE m.treatment_start_date END AS treatment_start_date,
  CASE WHEN t.id IS NOT NULL THEN t.discharged WHEN c.id IS NULL THEN m.latest_discharge_date END AS latest_discharge_date
FROM patient_master m LEFT JOIN t ON m.id = t.id LEFT JOIN c ON m.id = c.id

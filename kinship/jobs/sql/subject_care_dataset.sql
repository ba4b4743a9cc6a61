-- Appointments, assessments and private clients under every master their patient or client belongs to.
WITH a AS (FROM appointment WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
s AS (FROM assessment WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
t AS (FROM assessment_type WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
c AS (FROM private_client WHERE client_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) = 1),
i AS (
  SELECT 1 AS source_id, CAST(patient_id AS VARCHAR) AS uid, 'appointment' AS kind, id AS item_id,
         CAST(coalesce(actual_date, scheduled_date) AS DATE) AS activity_date, clinician_name AS detail FROM a
  UNION ALL
  SELECT 1, CAST(a.patient_id AS VARCHAR), 'assessment', s.id, CAST(coalesce(s.actual_date, s.scheduled_date) AS DATE),
         t.assessment_type
  FROM s LEFT JOIN a ON s.appointment_id = a.id LEFT JOIN t ON s.assessment_type_id = t.id
  UNION ALL
  SELECT 2, CAST(client_id AS VARCHAR), 'client', client_id, CAST(lmd AS DATE), site_code FROM c),
o AS (SELECT DISTINCT source_id, uid, patient_id FROM patient_link WHERE patient_id IN (SELECT id FROM patient_master))
SELECT o.patient_id, kind, item_id, activity_date, detail FROM i LEFT JOIN o USING (source_id, uid)

-- Rows removed per table and key when masters past their retention date go.
WITH gone AS (
  SELECT id FROM patient_master
  WHERE coalesce(greatest(child_retention_date, adult_retention_date), latest_discharge_date + 365) < DATE '2025-07-01'
    AND legal_hold IS DISTINCT FROM true),
l AS (SELECT *, patient_id IS NOT NULL AND patient_id IN (FROM gone) AS purged FROM patient_link),
u AS (SELECT source_id, uid FROM l WHERE uid IS NOT NULL GROUP BY ALL HAVING bool_and(purged)),
p AS (SELECT id FROM patient WHERE CAST(id AS VARCHAR) IN (SELECT uid FROM u WHERE source_id = 1)),
a AS (SELECT id FROM appointment WHERE patient_id IN (FROM p)),
r AS (
  SELECT 'patient_master' AS table_name, id FROM gone
  UNION ALL SELECT 'patient_link', id FROM l WHERE purged
  UNION ALL SELECT 'patient', id FROM p
  UNION ALL SELECT 'private_client', client_id FROM private_client
            WHERE CAST(client_id AS VARCHAR) IN (SELECT uid FROM u WHERE source_id = 2)
  UNION ALL SELECT 'appointment', id FROM a
  UNION ALL SELECT 'assessment', id FROM assessment WHERE appointment_id IN (SELECT id FROM a WHERE id IS NOT NULL))
SELECT table_name, id, count(*) AS purged_rows FROM r GROUP BY ALL

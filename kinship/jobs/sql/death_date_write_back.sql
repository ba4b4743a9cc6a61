-- Masters with the latest date of death among their current patient records.
WITH p AS (FROM patient WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
d AS (SELECT l.patient_id AS id, strftime(max(p.date_of_death), '%Y-%m-%d') AS died
      FROM patient_link l JOIN p ON l.uid = CAST(p.id AS VARCHAR) WHERE l.source_id = 1 GROUP BY ALL)
SELECT m.* REPLACE (CASE WHEN d.id IS NULL THEN m.date_of_death ELSE d.died END AS date_of_death)
FROM patient_master m LEFT JOIN d USING (id)

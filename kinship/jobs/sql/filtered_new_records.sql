-- Current priority-1 records failing the admission filter and never linked.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1)
SELECT id, date_of_death, last_modified FROM cp
WHERE id IS NOT NULL AND date_of_death IS NOT NULL
  AND CAST(id AS VARCHAR) NOT IN (SELECT uid FROM patient_link WHERE source_id = 1 AND uid IS NOT NULL)

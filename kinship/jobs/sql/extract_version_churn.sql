-- Per extract table: repeated rows, null keys, multi-version ids and stale current versions.
SELECT 'patient' AS table_name, (SELECT count(*) FROM patient) AS row_count, (SELECT count(DISTINCT id) FROM patient) AS id_count,
  (SELECT count(*) FROM patient WHERE id IS NULL) AS null_id_rows,
  (SELECT count(*) FROM patient) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM patient) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS multi_version_ids,
  (SELECT count(*) FROM (SELECT id, last_modified, max(last_modified) OVER (PARTITION BY id) AS mx,
                                row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
                         FROM patient WHERE id IS NOT NULL)
   WHERE rn = 1 AND mx IS NOT NULL AND (last_modified IS NULL OR last_modified < mx)) AS stale_current_ids
UNION ALL
SELECT 'appointment' AS table_name, (SELECT count(*) FROM appointment) AS row_count, (SELECT count(DISTINCT id) FROM appointment) AS id_count,
  (SELECT count(*) FROM appointment WHERE id IS NULL) AS null_id_rows,
  (SELECT count(*) FROM appointment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM appointment)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM appointment) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS multi_version_ids,
  (SELECT count(*) FROM (SELECT id, last_modified, max(last_modified) OVER (PARTITION BY id) AS mx,
                                row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
                         FROM appointment WHERE id IS NOT NULL)
   WHERE rn = 1 AND mx IS NOT NULL AND (last_modified IS NULL OR last_modified < mx)) AS stale_current_ids
UNION ALL
SELECT 'assessment' AS table_name, (SELECT count(*) FROM assessment) AS row_count, (SELECT count(DISTINCT id) FROM assessment) AS id_count,
  (SELECT count(*) FROM assessment WHERE id IS NULL) AS null_id_rows,
  (SELECT count(*) FROM assessment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessment)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM assessment) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS multi_version_ids,
  (SELECT count(*) FROM (SELECT id, last_modified, max(last_modified) OVER (PARTITION BY id) AS mx,
                                row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
                         FROM assessment WHERE id IS NOT NULL)
   WHERE rn = 1 AND mx IS NOT NULL AND (last_modified IS NULL OR last_modified < mx)) AS stale_current_ids
UNION ALL
SELECT 'assessment_type' AS table_name, (SELECT count(*) FROM assessment_type) AS row_count, (SELECT count(DISTINCT id) FROM assessment_type) AS id_count,
  (SELECT count(*) FROM assessment_type WHERE id IS NULL) AS null_id_rows,
  (SELECT count(*) FROM assessment_type) - (SELECT count(*) FROM (SELECT DISTINCT * FROM assessment_type)) AS repeated_rows,
  (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM assessment_type) WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2)) AS multi_version_ids,
  (SELECT count(*) FROM (SELECT id, last_modified, max(last_modified) OVER (PARTITION BY id) AS mx,
                                row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
                         FROM assessment_type WHERE id IS NOT NULL)
   WHERE rn = 1 AND mx IS NOT NULL AND (last_modified IS NULL OR last_modified < mx)) AS stale_current_ids

-- Crosswalk rows breaking an invariant, one row per problem.
WITH keys AS (SELECT DISTINCT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid FROM patient WHERE id IS NOT NULL
              UNION SELECT DISTINCT 2::BIGINT, CAST(client_id AS VARCHAR) FROM private_client WHERE client_id IS NOT NULL),
l AS (SELECT *, CASE WHEN uid IS NOT NULL AND source_id IS NOT NULL THEN count(*) OVER (PARTITION BY source_id, uid) END AS n FROM patient_link)
SELECT id AS link_id, source_id, uid, 'null_uid' AS problem FROM l WHERE uid IS NULL
UNION ALL SELECT id, source_id, uid, 'repeated_uid' FROM l WHERE n > 1
UNION ALL SELECT id, source_id, uid, 'dangling_master' FROM l WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_master)
UNION ALL SELECT id, source_id, uid, 'null_timestamp' FROM l WHERE last_modified_ts IS NULL
UNION ALL SELECT id, source_id, uid, 'missing_record' FROM l
  WHERE uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM keys k WHERE k.source_id = l.source_id AND k.uid = l.uid)

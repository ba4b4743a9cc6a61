-- Prior links with private-client times applied; unseen clients get an id derived from their key.
WITH g AS (SELECT CAST(client_id AS VARCHAR) AS uid, client_id, max(lmd) AS ts FROM private_client WHERE client_id IS NOT NULL GROUP BY client_id),
base AS (SELECT coalesce(max(id), 0) AS b FROM patient_link)
SELECT l.id, l.patient_id, l.source_id, l.uid,
       CASE WHEN l.source_id = 2 AND g.ts > l.last_modified_ts THEN g.ts ELSE l.last_modified_ts END AS last_modified_ts,
       CASE WHEN l.source_id = 2 AND g.ts > l.last_modified_ts THEN 'link_refresh' ELSE l.last_modified_by END AS last_modified_by
FROM patient_link l LEFT JOIN g ON g.uid = l.uid AND l.source_id = 2
UNION ALL
SELECT (SELECT b FROM base) + 1 + xor(g.client_id << 1, g.client_id >> 63), NULL::BIGINT, 2::BIGINT, g.uid, g.ts, 'link_refresh'
FROM g WHERE NOT EXISTS (SELECT 1 FROM patient_link l WHERE l.source_id = 2 AND l.uid = g.uid)

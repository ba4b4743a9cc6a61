-- Known links touched by newer source times; unseen admitted (source, uid) pairs added unassigned.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1),
roots AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS ts, coalesce(date_of_death IS NULL, false) AS admitted FROM cp
          UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, true FROM private_client),
g AS (SELECT source_id, uid, max(ts) AS ts, max(CASE WHEN admitted THEN ts END) AS admitted_ts, bool_or(admitted) AS admitted
      FROM roots WHERE uid IS NOT NULL GROUP BY source_id, uid),
touched AS (SELECT l.id, l.patient_id, l.source_id, l.uid,
                   CASE WHEN g.ts > l.last_modified_ts THEN g.ts ELSE l.last_modified_ts END AS last_modified_ts,
                   CASE WHEN g.ts > l.last_modified_ts THEN 'link_refresh' ELSE l.last_modified_by END AS last_modified_by
            FROM patient_link l LEFT JOIN g ON g.source_id = l.source_id AND g.uid = l.uid),
fresh AS (SELECT g.* FROM g WHERE g.admitted AND NOT EXISTS (SELECT 1 FROM patient_link l WHERE l.source_id = g.source_id AND l.uid = g.uid))
SELECT * FROM touched
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM patient_link) + row_number() OVER (ORDER BY source_id, uid) AS id,
       NULL::BIGINT AS patient_id, source_id, uid, admitted_ts AS last_modified_ts, 'link_refresh' AS last_modified_by
FROM fresh

-- Per source: current records, links, watermark and links due for restaging.
WITH cp AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM patient) WHERE rn = 1), cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1), rec AS (SELECT 1::BIGINT AS source_id, CAST(id AS VARCHAR) AS uid, last_modified AS last_modified_ts, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address FROM cp WHERE id IS NOT NULL UNION ALL SELECT 2::BIGINT, CAST(client_id AS VARCHAR), lmd, nnn, forename, surname, dob, post_code, email FROM cc WHERE client_id IS NOT NULL),
wm AS (SELECT s.id AS source_id, s.enabled,
              coalesce((SELECT max(m.last_modified_ts) FROM patient_master m
                        WHERE m.id IN (SELECT l.patient_id FROM patient_link l WHERE l.source_id = s.id)),
                       TIMESTAMP '1900-01-01 00:00:00') AS watermark
       FROM source_registry s),
staged AS (SELECT l.source_id, count(*) AS pending
           FROM patient_link l JOIN wm ON wm.source_id = l.source_id AND wm.enabled
           JOIN rec r ON r.source_id = l.source_id AND r.uid = l.uid
           WHERE (l.patient_id IS NULL OR l.last_modified_ts > wm.watermark)
             AND NOT (r.nhs_number IS NULL AND (r.first_name IS NULL OR r.last_name IS NULL OR r.dob IS NULL OR r.post_code IS NULL) AND (r.email_address IS NULL OR r.dob IS NULL))
           GROUP BY l.source_id)
SELECT wm.source_id,
       (SELECT count(*) FROM rec WHERE rec.source_id = wm.source_id) AS records,
       (SELECT max(last_modified_ts) FROM rec WHERE rec.source_id = wm.source_id) AS newest_record_ts,
       (SELECT count(*) FROM patient_link l WHERE l.source_id = wm.source_id) AS links,
       (SELECT max(last_modified_ts) FROM patient_link l WHERE l.source_id = wm.source_id) AS newest_link_ts,
       wm.watermark, coalesce(staged.pending, 0) AS pending
FROM wm LEFT JOIN staged ON staged.source_id = wm.source_id

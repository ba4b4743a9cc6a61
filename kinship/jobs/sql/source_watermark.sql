-- Per registered source, newest change time of the masters it links to.
SELECT s.id AS source_id,
       coalesce((SELECT max(m.last_modified_ts) FROM patient_master m
                 WHERE m.id IN (SELECT l.patient_id FROM patient_link l WHERE l.source_id = s.id)),
                TIMESTAMP '1900-01-01 00:00:00') AS watermark
FROM source_registry s

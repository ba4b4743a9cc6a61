-- Golden records after the links of private clients are taken back.
WITH lost AS (SELECT DISTINCT patient_id FROM patient_link WHERE source_id = 2 AND patient_id IS NOT NULL),
remaining AS (SELECT * FROM patient_link WHERE source_id IS DISTINCT FROM 2),
counts AS (SELECT patient_id, count(*) AS links FROM remaining WHERE patient_id IS NOT NULL GROUP BY ALL),
behind AS (SELECT r.patient_id, p.*, coalesce(p.last_modified, TIMESTAMP '0001-01-01') AS changed
           FROM remaining r JOIN lost USING (patient_id) JOIN (SELECT * EXCLUDE (extract_ts) FROM patient) p ON CAST(p.id AS VARCHAR) = r.uid
           WHERE r.source_id = 1),
newest AS (SELECT patient_id,
    max({'newest': changed, 'v': nhs_number}) FILTER (nhs_number IS NOT NULL) AS nhs_number,
    max({'newest': changed, 'v': first_name}) FILTER (first_name IS NOT NULL) AS first_name,
    max({'newest': changed, 'v': last_name}) FILTER (last_name IS NOT NULL) AS last_name,
    max({'newest': changed, 'v': date_of_birth}) FILTER (date_of_birth IS NOT NULL) AS dob,
    max({'newest': changed, 'v': post_code}) FILTER (post_code IS NOT NULL) AS post_code,
    max({'newest': changed, 'v': email_address}) FILTER (email_address IS NOT NULL) AS email_address,
    max(last_modified) AS last_modified_ts FROM behind GROUP BY patient_id)
SELECT m.id, CASE WHEN l.patient_id IS NULL THEN m.nhs_number ELSE n.nhs_number.v END AS nhs_number,
       CASE WHEN l.patient_id IS NULL THEN m.first_name ELSE n.first_name.v END AS first_name,
       CASE WHEN l.patient_id IS NULL THEN m.last_name ELSE n.last_name.v END AS last_name,
       CASE WHEN l.patient_id IS NULL THEN m.dob ELSE n.dob.v END AS dob,
       CASE WHEN l.patient_id IS NULL THEN m.post_code ELSE n.post_code.v END AS post_code,
       CASE WHEN l.patient_id IS NULL THEN m.email_address ELSE n.email_address.v END AS email_address,
       CASE WHEN l.patient_id IS NULL THEN m.last_modified_ts ELSE n.last_modified_ts END AS last_modified_ts,
       l.patient_id IS NOT NULL AS restored, coalesce(c.links, 0) AS links
FROM patient_master m LEFT JOIN lost l ON l.patient_id = m.id LEFT JOIN counts c ON c.patient_id = m.id LEFT JOIN newest n ON n.patient_id = m.id
WHERE l.patient_id IS NULL OR c.links > 0

-- Masters with the same identifier: the lowest id survives with the newest values and all links.
WITH m AS (
  SELECT *, nhs_number IS NOT NULL AND nhs_number <> 9999999999 AS groups FROM patient_master),
s AS (
  SELECT *, CASE WHEN groups THEN min(id) OVER g ELSE id END AS surviving_id FROM m WINDOW g AS (PARTITION BY groups, nhs_number)),
b AS (
  SELECT surviving_id AS id,
    first(first_name ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER (WHERE first_name IS NOT NULL) AS first_name,
    first(last_name ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER (WHERE last_name IS NOT NULL) AS last_name,
    first(dob ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER (WHERE dob IS NOT NULL) AS dob,
    first(post_code ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER (WHERE post_code IS NOT NULL) AS post_code,
    first(email_address ORDER BY last_modified_ts DESC NULLS LAST, id) FILTER (WHERE email_address IS NOT NULL) AS email_address,
    max(last_modified_ts) AS last_modified_ts
  FROM s GROUP BY surviving_id),
v AS (SELECT id, surviving_id, nhs_number, first_name, last_name, dob, post_code, email_address, last_modified_ts
      FROM s WHERE id <> surviving_id
      UNION ALL
      SELECT b.id, b.id, s.nhs_number, b.first_name, b.last_name, b.dob, b.post_code, b.email_address, b.last_modified_ts
      FROM b JOIN s ON s.id = b.id),
l AS (SELECT s.surviving_id AS id, count(*) AS links FROM patient_link k JOIN s ON k.patient_id = s.id GROUP BY 1)
SELECT v.*, coalesce(l.links, 0) AS links FROM v LEFT JOIN l ON v.id = l.id

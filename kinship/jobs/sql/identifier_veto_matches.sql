-- Per record the first rule with a master that the identifier veto leaves, and the masters it refuses.
WITH r AS (
  SELECT 1 AS source_id, CAST(id AS VARCHAR) AS uid, nhs_number, first_name, last_name, date_of_birth AS dob, post_code, email_address
  FROM patient WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1
  UNION ALL
  SELECT 2, CAST(client_id AS VARCHAR), nnn, forename, surname, dob, post_code, email FROM private_client WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) = 1),
p AS (
  SELECT source_id, uid, m.id, 1 AS rule, false AS refused FROM r JOIN patient_master m USING (nhs_number)
  UNION ALL
  SELECT source_id, uid, m.id, 2, coalesce(m.nhs_number <> r.nhs_number, false) FROM r JOIN patient_master m USING (first_name, last_name, dob, post_code)
  UNION ALL
  SELECT source_id, uid, m.id, 3, coalesce(m.nhs_number <> r.nhs_number, false) FROM r JOIN patient_master m USING (email_address, dob)),
b AS (SELECT source_id, uid, min(rule) FILTER (WHERE NOT refused) AS rule,
             arg_min(id, rule * 1000000000000 + id) FILTER (WHERE NOT refused) AS patient_id,
             count(DISTINCT id) FILTER (WHERE refused) AS refused FROM p GROUP BY ALL)
SELECT r.source_id, r.uid, b.rule, b.patient_id, coalesce(b.refused, 0) AS refused FROM r LEFT JOIN b USING (source_id, uid)

-- Identifiers held by two or more masters.
SELECT nhs_number, count(*) AS master_count, min(id) AS first_id, max(id) AS last_id
FROM patient_master WHERE nhs_number IS NOT NULL GROUP BY nhs_number HAVING count(*) >= 2

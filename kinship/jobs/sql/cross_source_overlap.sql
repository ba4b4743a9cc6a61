-- Masters with links from two or more sources.
SELECT m.id, count(DISTINCT l.source_id) AS sources, count(*) AS links
FROM patient_master m JOIN patient_link l ON l.patient_id = m.id
GROUP BY m.id HAVING count(DISTINCT l.source_id) >= 2

-- Each master with its link counts, in total and per source.
SELECT m.id, count(l.id) AS links, count(l.id) FILTER (WHERE l.source_id = 1) AS source_1_links,
       count(l.id) FILTER (WHERE l.source_id = 2) AS source_2_links, count(DISTINCT l.source_id) AS sources
FROM patient_master m LEFT JOIN patient_link l ON l.patient_id = m.id
GROUP BY m.id

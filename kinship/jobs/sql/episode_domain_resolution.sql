-- Activities of one golden record that lie at most 30 days apart, step by step.
WITH visits AS (SELECT * FROM appointment WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
tests AS (SELECT * FROM assessment WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) = 1),
activities AS (
    SELECT 1 AS visit, id, patient_id, actual_date AS day FROM visits WHERE actual_date IS NOT NULL AND cancelled IS DISTINCT FROM true
    UNION ALL
    SELECT 0, t.id, v.patient_id, t.actual_date FROM tests t JOIN visits v ON v.id = t.appointment_id
    WHERE t.actual_date IS NOT NULL AND t.cancelled IS DISTINCT FROM true),
owned AS (SELECT DISTINCT a.visit, a.id, l.patient_id, a.day FROM activities a
          JOIN patient_link l ON l.source_id = 1 AND l.uid = CAST(a.patient_id AS VARCHAR)
          WHERE l.patient_id IN (SELECT id FROM patient_master)),
marked AS (SELECT *, coalesce(day - lag(day) OVER (PARTITION BY patient_id ORDER BY day), 31) > 30 AS begins FROM owned),
numbered AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY patient_id ORDER BY day) AS episode FROM marked)
SELECT patient_id, min(day) AS start_date, max(day) AS end_date, count(*) FILTER (visit = 1) AS appointments,
       count(*) FILTER (visit = 0) AS assessments
FROM numbered GROUP BY patient_id, episode

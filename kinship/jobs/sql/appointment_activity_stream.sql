-- Per patient: current appointments, attendance, cancellations and first/last actual date.
WITH ca AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn FROM appointment) WHERE rn = 1)
SELECT patient_id, count(*) AS appointments,
       count(*) FILTER (WHERE actual_date IS NOT NULL AND NOT coalesce(cancelled, false)) AS attended,
       count(*) FILTER (WHERE cancelled) AS cancelled,
       min(actual_date) AS first_actual_date, max(actual_date) AS last_actual_date
FROM ca WHERE id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY patient_id

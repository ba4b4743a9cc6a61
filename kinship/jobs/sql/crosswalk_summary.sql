-- Per source id of the crosswalk: size, assignment and defects.
WITH l AS (SELECT *, patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patient_master) AS dangling_row,
                  CASE WHEN uid IS NOT NULL THEN count(*) OVER (PARTITION BY source_id, uid) END AS n_uid
           FROM patient_link)
SELECT source_id, count(*) AS link_rows, count(DISTINCT uid) AS distinct_uids, count(patient_id) AS assigned,
       count(*) FILTER (WHERE patient_id IS NULL) AS unassigned, count(DISTINCT patient_id) AS distinct_masters,
       count(*) FILTER (WHERE dangling_row) AS dangling, count(*) FILTER (WHERE uid IS NULL) AS null_uid,
       count(*) FILTER (WHERE n_uid > 1) AS repeated_uid_rows
FROM l GROUP BY source_id

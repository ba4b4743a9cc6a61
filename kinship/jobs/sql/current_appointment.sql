-- Newest extracted version per id (null ids form one group), extract_ts dropped.
SELECT * EXCLUDE (rn, extract_ts)
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY extract_ts DESC NULLS LAST, last_modified DESC NULLS LAST) AS rn
      FROM appointment)
WHERE rn = 1

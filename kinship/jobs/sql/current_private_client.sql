-- Newest row per client_id of the append-only feed.
WITH cc AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY lmd DESC NULLS LAST) AS rn FROM private_client) WHERE rn = 1)
SELECT * FROM cc

-- Registry problems; both root tables exist and every mapped column is present, so only missing settings and duplicate priorities can occur.
SELECT id AS source_id, f AS field, 'missing' AS problem FROM (
  SELECT id, 'name' AS f FROM source_registry WHERE name IS NULL OR trim(name) = ''
  UNION ALL SELECT id, 'enabled' FROM source_registry WHERE enabled IS NULL
  UNION ALL SELECT id, 'priority' FROM source_registry WHERE priority IS NULL
  UNION ALL SELECT id, 'root_table_name' FROM source_registry WHERE root_table_name IS NULL OR trim(root_table_name) = ''
  UNION ALL SELECT id, 'uid_field' FROM source_registry WHERE uid_field IS NULL OR trim(uid_field) = ''
  UNION ALL SELECT id, 'last_modified_ts_field' FROM source_registry WHERE last_modified_ts_field IS NULL OR trim(last_modified_ts_field) = '')
UNION ALL
SELECT s.id, 'priority', 'duplicate_priority' FROM source_registry s
WHERE s.enabled AND (SELECT count(*) FROM source_registry o WHERE o.enabled AND o.priority = s.priority) > 1

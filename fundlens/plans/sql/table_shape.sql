-- One row per column of the raw export with the table's size.
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, c.data_type,
  CAST((SELECT count(*) FROM campaigns) AS BIGINT) AS n_rows, CAST(15 AS INTEGER) AS n_cols
FROM (VALUES
  (1, 'project_id', 'string'),
  (2, 'name', 'string'),
  (3, 'desc', 'string'),
  (4, 'goal', 'string'),
  (5, 'keywords', 'string'),
  (6, 'disable_communication', 'string'),
  (7, 'country', 'string'),
  (8, 'currency', 'string'),
  (9, 'deadline', 'string'),
  (10, 'state_changed_at', 'string'),
  (11, 'created_at', 'string'),
  (12, 'launched_at', 'string'),
  (13, 'backers_count', 'string'),
  (14, 'final_status', 'string'),
  (15, 'exported_at', 'timestamp_ntz')
) AS c(position, column_name, data_type)

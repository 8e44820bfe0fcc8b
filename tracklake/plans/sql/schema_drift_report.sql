WITH files AS (
  SELECT table_name, file_path, file_columns,
         array_to_string(list_filter(string_split(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '/'),
                                     lambda s: contains(s, '=')), '/') AS partition_spec
  FROM lake_files
  WHERE table_name IN ('daily_longest_tracks', 'monthly_duration')
    AND NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]')
    AND NOT regexp_matches(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '(^|/)[_.]')
), parts AS (
  SELECT DISTINCT table_name, partition_spec FROM catalog_partitions
  WHERE table_name IN ('daily_longest_tracks', 'monthly_duration')
), specs AS (
  SELECT table_name, partition_spec, count(*) AS n_files FROM files GROUP BY 1, 2
), cat AS (
  SELECT DISTINCT table_name, column_name, data_type FROM catalog_columns
  WHERE table_name IN ('daily_longest_tracks', 'monthly_duration') AND NOT is_partition
), stored AS (
  SELECT DISTINCT table_name, file_path, c.name AS column_name, c.type AS data_type
  FROM files, unnest(file_columns) AS u(c)
)
SELECT s.table_name, 'new_partition' AS kind, s.partition_spec AS item, CAST(NULL AS VARCHAR) AS detail, s.n_files
FROM specs s ANTI JOIN parts p USING (table_name, partition_spec)
UNION ALL
SELECT p.table_name, 'missing_partition', p.partition_spec, NULL, 0
FROM parts p ANTI JOIN specs s USING (table_name, partition_spec)
UNION ALL
SELECT st.table_name, 'new_column', st.column_name, st.data_type, count(DISTINCT st.file_path)
FROM stored st ANTI JOIN cat c USING (table_name, column_name)
GROUP BY 1, 3, 4
UNION ALL
SELECT st.table_name, 'type_change', st.column_name, st.data_type, count(DISTINCT st.file_path)
FROM stored st JOIN cat c USING (table_name, column_name)
WHERE st.data_type <> c.data_type
GROUP BY 1, 3, 4
UNION ALL
SELECT f.table_name, 'missing_column', c.column_name, NULL, count(*)
FROM files f JOIN cat c USING (table_name)
WHERE NOT EXISTS (SELECT 1 FROM stored st WHERE st.table_name = f.table_name
                  AND st.file_path = f.file_path AND st.column_name = c.column_name)
GROUP BY 1, 3

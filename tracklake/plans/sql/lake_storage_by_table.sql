WITH classified AS (
  SELECT *,
         regexp_matches(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '(^|/)[_.]') AS hidden_folder,
         regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]') AS hidden_name
  FROM lake_files
)
SELECT table_name,
       count(*) FILTER (WHERE NOT hidden_name AND NOT hidden_folder) AS n_data_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT hidden_name AND NOT hidden_folder), 0) AS data_bytes,
       count(*) FILTER (WHERE hidden_name AND NOT hidden_folder) AS n_marker_files,
       count(*) FILTER (WHERE hidden_folder) AS n_temp_files,
       count(*) FILTER (WHERE NOT hidden_name AND NOT hidden_folder AND size_bytes = 0) AS n_empty_data_files,
       max(modified_at) FILTER (WHERE NOT hidden_name AND NOT hidden_folder) AS last_modified_at
FROM classified GROUP BY table_name

WITH data_files AS (
  SELECT *, array_to_string(list_filter(string_split(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '/'),
                                        lambda s: contains(s, '=')), '/') AS partition_spec
  FROM lake_files
  WHERE NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]')
    AND NOT regexp_matches(regexp_extract(file_path, '^(.*)/[^/]*$', 1), '(^|/)[_.]')
)
SELECT table_name, partition_spec, count(*) AS n_files,
       count(*) FILTER (WHERE size_bytes < 1048576) AS n_small,
       count(*) FILTER (WHERE size_bytes = 0) AS n_empty,
       sum(size_bytes) AS total_bytes
FROM data_files GROUP BY 1, 2 HAVING count(*) FILTER (WHERE size_bytes < 1048576) >= 2

WITH last AS (
  SELECT track_id, arg_max(coalesce(album_release_date, ''), row_no) AS date,
         arg_max(CAST(trim(track_duration_min, E' \t\n\r\x0b\x0c') AS DOUBLE), row_no) AS minutes
  FROM track_source
  WHERE track_id IS NOT NULL
    AND regexp_full_match(track_duration_min, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
  GROUP BY track_id
)
SELECT CASE WHEN length(date) >= 7 THEN substring(date, 1, 4) ELSE 'unknown' END AS year,
       CASE WHEN length(date) >= 7 THEN substring(date, 6, 2) ELSE 'unknown' END AS month,
       count(*) AS n_tracks, sum(minutes) AS total_duration_min
FROM last GROUP BY ALL

WITH per_row AS (
  SELECT DISTINCT rid, year, month, genre, duration_min FROM (
    SELECT row_number() OVER () AS rid, year, month, duration_min,
           unnest(list_transform(genres, lambda g: regexp_replace(g, '^\s+|\s+$', '', 'g'))) AS genre
    FROM raw_tracks WHERE isfinite(duration_min))
  WHERE genre IS NOT NULL AND length(genre) > 0
)
SELECT year, month, genre, sum(duration_min) AS total_min, count(*) AS n_rows
FROM per_row GROUP BY year, month, genre

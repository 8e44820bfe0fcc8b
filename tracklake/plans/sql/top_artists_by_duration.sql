WITH per_artist AS (
  SELECT artist, sum(duration_min) AS total_min, count(*) AS n_rows
  FROM raw_tracks WHERE length(artist) > 0 AND isfinite(duration_min)
  GROUP BY artist
)
SELECT CAST(row_number() OVER (ORDER BY round(total_min, 6) DESC, artist) AS INT) AS position,
       artist, total_min, n_rows
FROM per_artist
ORDER BY position LIMIT 20

WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY year, month
           ORDER BY duration_min DESC NULLS LAST, track_id NULLS LAST, track_name NULLS LAST,
                    artist NULLS LAST, album NULLS LAST, album_id NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY year, month) AS n_tracks
  FROM raw_tracks
)
SELECT year, month, track_id, track_name, artist, album_id, duration_min, n_tracks
FROM ranked WHERE rn = 1

WITH ranked AS (
  SELECT *, substring(album_release_date, 9, 2) AS day,
         row_number() OVER (
           PARTITION BY year, month, substring(album_release_date, 9, 2)
           ORDER BY duration_min DESC NULLS LAST, track_id NULLS LAST, track_name NULLS LAST,
                    artist NULLS LAST, album NULLS LAST, album_id NULLS LAST) AS rank
  FROM raw_tracks WHERE year = '2025' AND month = '10'
)
SELECT track_id, track_name, artist, album, album_id, duration_min, CAST(rank AS INT) AS rank,
       year, month, coalesce(day, '') AS day
FROM ranked WHERE rank <= 10

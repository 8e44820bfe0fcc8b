WITH ranked AS (
  SELECT artist, year, month, substring(album_release_date, 9, 2) AS day,
         row_number() OVER (
           PARTITION BY year, month, substring(album_release_date, 9, 2)
           ORDER BY duration_min DESC NULLS LAST, track_id NULLS LAST, track_name NULLS LAST,
                    artist NULLS LAST, album NULLS LAST, album_id NULLS LAST) AS rank
  FROM raw_tracks
)
SELECT artist, count(*) AS n_places, count(*) FILTER (WHERE rank = 1) AS n_first,
       count(DISTINCT {'y': year, 'm': month, 'd': day}) AS n_days
FROM ranked WHERE rank <= 10 AND length(artist) > 0 GROUP BY artist

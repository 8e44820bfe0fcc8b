SELECT track_id, album_release_date, year, month, duration_min, count(*) AS n_copies
FROM raw_tracks
GROUP BY track_id, track_name, artist, album, album_id, duration_min, genres,
         album_release_date, year, month
HAVING count(*) >= 2

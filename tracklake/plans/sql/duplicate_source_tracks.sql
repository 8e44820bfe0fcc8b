SELECT track_id, count(*) AS n_rows,
       count(DISTINCT {'a': track_name, 'b': track_number, 'c': track_popularity, 'd': explicit,
                       'e': artist_name, 'f': artist_popularity, 'g': artist_followers,
                       'h': artist_genres, 'i': album_id, 'j': album_name,
                       'k': album_release_date, 'l': album_total_tracks, 'm': album_type,
                       'n': track_duration_min}) AS n_versions,
       min(row_no) AS first_row_no
FROM track_source GROUP BY track_id HAVING count(*) >= 2

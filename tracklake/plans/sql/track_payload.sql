SELECT row_no, track_id, track_name, artist_name AS artist, album_name AS album, album_id,
       CAST(trim(track_duration_min, E' \t\n\r\x0b\x0c') AS DOUBLE) AS duration_min,
       CASE WHEN length(artist_genres) > 0 THEN string_split(artist_genres, ',')
            ELSE CAST([] AS VARCHAR[]) END AS genres,
       album_release_date
FROM track_source
WHERE regexp_full_match(track_duration_min, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')

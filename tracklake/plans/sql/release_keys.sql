SELECT row_no,
       substring(album_release_date, 1, 7) AS routing_key,
       CASE WHEN length(album_release_date) >= 7 THEN substring(album_release_date, 1, 4) ELSE 'unknown' END AS year,
       CASE WHEN length(album_release_date) >= 7 THEN substring(album_release_date, 6, 2) ELSE 'unknown' END AS month,
       substring(album_release_date, 9, 2) AS day
FROM track_source

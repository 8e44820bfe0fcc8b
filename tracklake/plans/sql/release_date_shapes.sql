SELECT CASE
         WHEN album_release_date IS NULL THEN 'null'
         WHEN album_release_date = '' THEN 'empty'
         WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'day'
         WHEN regexp_full_match(album_release_date, '[0-9]{4}-[0-9]{2}') THEN 'month'
         WHEN regexp_full_match(album_release_date, '[0-9]{4}') THEN 'year'
         ELSE 'other' END AS shape,
       count(*) AS n
FROM track_source GROUP BY 1

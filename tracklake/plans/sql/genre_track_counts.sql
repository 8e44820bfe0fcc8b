WITH per_row AS (
  SELECT DISTINCT rid, genre, artist FROM (
    SELECT row_number() OVER () AS rid, artist,
           unnest(list_transform(genres, lambda g: regexp_replace(g, '^\s+|\s+$', '', 'g'))) AS genre
    FROM raw_tracks)
  WHERE genre IS NOT NULL AND length(genre) > 0
)
SELECT genre, count(*) AS n_rows,
       count(DISTINCT CASE WHEN length(artist) > 0 THEN artist END) AS n_artists
FROM per_row GROUP BY genre

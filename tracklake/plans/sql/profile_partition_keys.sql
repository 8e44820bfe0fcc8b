SELECT 'distinct_artists' AS section, CAST(NULL AS VARCHAR) AS key,
       count(DISTINCT artist_name) AS n
FROM track_source WHERE length(artist_name) > 0
UNION ALL
SELECT 'artist', artist_name, count(*) FROM track_source WHERE length(artist_name) > 0 GROUP BY 2
UNION ALL
SELECT 'year', substring(album_release_date, 1, 4), count(*)
FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 2
UNION ALL
SELECT 'year_month', substring(album_release_date, 1, 7), count(*)
FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 2

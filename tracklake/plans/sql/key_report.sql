WITH profile AS (
  SELECT 1 AS section_no, 'distinct_artists' AS section, CAST(NULL AS VARCHAR) AS key,
         count(DISTINCT artist_name) AS n
  FROM track_source WHERE length(artist_name) > 0
  UNION ALL
  SELECT 2, 'artist', artist_name, count(*) FROM track_source WHERE length(artist_name) > 0 GROUP BY 3
  UNION ALL
  SELECT 3, 'year', substring(album_release_date, 1, 4), count(*)
  FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 3
  UNION ALL
  SELECT 4, 'year_month', substring(album_release_date, 1, 7), count(*)
  FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 3
)
SELECT row_number() OVER (ORDER BY section_no, key NULLS FIRST) AS line_no, section, key, n
FROM profile

WITH counts AS (
  SELECT 'artist' AS dimension, artist_name AS key, count(*) AS n
  FROM track_source WHERE length(artist_name) > 0 GROUP BY 2
  UNION ALL
  SELECT 'year', substring(album_release_date, 1, 4), count(*)
  FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 2
  UNION ALL
  SELECT 'year_month', substring(album_release_date, 1, 7), count(*)
  FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 2
), dims AS (
  SELECT * FROM (VALUES ('artist'), ('year'), ('year_month')) AS t(dimension)
)
SELECT d.dimension,
       count(c.key) AS n_keys,
       coalesce(sum(c.n), 0)::BIGINT AS n_rows,
       max(c.n) AS max_n,
       max(c.n) / sum(c.n) AS max_share,
       count(*) FILTER (WHERE regexp_matches(c.key, '[^A-Za-z0-9 _-]')) AS n_unsafe_keys
FROM dims d LEFT JOIN counts c ON c.dimension = d.dimension
GROUP BY d.dimension

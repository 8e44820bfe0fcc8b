WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY year, month, substring(album_release_date, 9, 2)
           ORDER BY duration_min DESC NULLS LAST) AS rank
  FROM raw_tracks
), top AS (
  SELECT year, month, count(*) AS n_top10, sum(duration_min) AS top10_duration_min
  FROM ranked WHERE rank <= 10 GROUP BY year, month
), total AS (
  SELECT year, month, sum(duration_min) AS total_duration_min FROM raw_tracks GROUP BY year, month
)
SELECT year, month, n_top10, top10_duration_min, total_duration_min,
       top10_duration_min / nullif(total_duration_min, 0) AS share
FROM top JOIN total USING (year, month)

WITH months AS (
  SELECT year, month, sum(duration_min) AS total_min
  FROM raw_tracks WHERE isfinite(duration_min) GROUP BY year, month
)
SELECT year, month, total_min, sum(total_min) OVER (PARTITION BY year) AS year_total_min,
       CASE WHEN sum(total_min) OVER (PARTITION BY year) <> 0
            THEN total_min / sum(total_min) OVER (PARTITION BY year) END AS share
FROM months

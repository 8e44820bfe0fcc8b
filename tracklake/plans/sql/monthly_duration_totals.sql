SELECT year, month, sum(duration_min) AS total_duration_min,
       sum(duration_min) * 60 AS total_duration_sec, sum(duration_min) / 60 AS total_duration_hours
FROM raw_tracks GROUP BY year, month ORDER BY year, month

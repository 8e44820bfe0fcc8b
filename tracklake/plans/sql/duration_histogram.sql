SELECT CASE WHEN isfinite(duration_min) THEN CAST(floor(duration_min) AS BIGINT) END AS bucket,
       count(*) AS n
FROM raw_tracks GROUP BY 1

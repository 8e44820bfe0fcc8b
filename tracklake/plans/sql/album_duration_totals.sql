SELECT album_id, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks,
       sum(duration_min) FILTER (WHERE isfinite(duration_min)) AS total_min,
       count(*) FILTER (WHERE duration_min IS NULL OR isnan(duration_min)) AS n_invalid
FROM raw_tracks WHERE album_id IS NOT NULL GROUP BY album_id

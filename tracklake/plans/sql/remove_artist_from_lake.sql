SELECT year, month,
       count(*) FILTER (artist IS NOT DISTINCT FROM 'Lumo Varekai') AS n_removed,
       count(*) FILTER (artist IS DISTINCT FROM 'Lumo Varekai') AS n_kept,
       sum(duration_min) FILTER (artist IS DISTINCT FROM 'Lumo Varekai') AS total_duration_min
FROM raw_tracks GROUP BY year, month

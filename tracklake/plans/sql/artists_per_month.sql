SELECT year, month, count(*) AS n_rows, count(DISTINCT track_id) AS n_tracks,
       count(DISTINCT CASE WHEN length(artist) > 0 THEN artist END) AS n_artists
FROM raw_tracks GROUP BY year, month

SELECT substring(album_release_date, 1, 4) AS year, count(*) AS n
FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 1

SELECT substring(album_release_date, 1, 7) AS year_month, count(*) AS n
FROM track_source WHERE length(album_release_date) >= 7 GROUP BY 1

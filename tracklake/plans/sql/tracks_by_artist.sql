SELECT artist_name, count(*) AS n FROM track_source WHERE length(artist_name) > 0 GROUP BY artist_name

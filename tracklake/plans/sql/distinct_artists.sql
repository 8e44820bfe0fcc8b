SELECT count(DISTINCT artist_name) AS n FROM track_source WHERE length(artist_name) > 0

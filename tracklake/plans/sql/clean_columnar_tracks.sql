SELECT DISTINCT * FROM raw_tracks

SELECT * FROM track_source ORDER BY row_no LIMIT 10000

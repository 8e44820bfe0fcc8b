SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE regexp_full_match(track_duration_min,
         '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) AS rows_published,
       count(*) FILTER (WHERE track_duration_min IS NULL OR NOT regexp_full_match(track_duration_min,
         '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')) AS rows_quarantined
FROM track_source

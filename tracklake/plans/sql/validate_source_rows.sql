WITH checked AS (
  SELECT row_no, track_id,
         track_duration_min IS NOT NULL AND NOT regexp_full_match(track_duration_min,
           '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AS bad_duration,
         album_total_tracks IS NULL OR album_type IS NULL OR track_duration_min IS NULL AS missing
  FROM track_source
)
SELECT row_no, track_id,
       list_filter([CASE WHEN bad_duration THEN 'bad_duration' END,
                    CASE WHEN missing THEN 'missing_fields' END], lambda x: x IS NOT NULL) AS reasons
FROM checked WHERE bad_duration OR missing

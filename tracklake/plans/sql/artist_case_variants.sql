WITH keyed AS (
  SELECT lower(regexp_replace(artist_name, '^\s+|\s+$', '', 'g')) AS norm, artist_name
  FROM track_source WHERE artist_name IS NOT NULL
)
SELECT norm, count(DISTINCT artist_name) AS n_spellings,
       list_sort(list(DISTINCT artist_name)) AS spellings, count(*) AS n_rows
FROM keyed WHERE length(norm) > 0
GROUP BY norm HAVING count(DISTINCT artist_name) >= 2

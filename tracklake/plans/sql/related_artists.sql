WITH named AS (SELECT artist, track_id, genres FROM raw_tracks WHERE artist <> ''),
held AS (
  SELECT DISTINCT artist, trim(genre) AS genre FROM (SELECT artist, unnest(genres) AS genre FROM named) WHERE trim(genre) <> ''
),
sizes AS (SELECT artist, count(*) AS n FROM held GROUP BY artist),
tracks AS (SELECT artist, count(DISTINCT track_id) AS n FROM named GROUP BY artist),
pairs AS (
  SELECT a.artist, b.artist AS related_artist, count(*) AS n_shared
  FROM held a JOIN held b ON a.genre = b.genre AND a.artist <> b.artist GROUP BY ALL
),
scored AS (
  SELECT p.*, n_shared / (a.n + b.n - n_shared) AS similarity, t.n AS n_tracks
  FROM pairs p JOIN sizes a ON p.artist = a.artist JOIN sizes b ON p.related_artist = b.artist
  JOIN tracks t ON p.related_artist = t.artist
)
SELECT artist, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, n_tracks DESC, related_artist) AS INTEGER) AS rank,
       related_artist, n_shared, similarity
FROM scored QUALIFY rank <= 10

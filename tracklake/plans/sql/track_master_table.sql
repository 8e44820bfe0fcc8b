WITH listed AS (
  SELECT *, row(track_name, track_number, track_popularity, explicit, artist_name, artist_popularity,
                artist_followers, artist_genres, album_id, album_name, album_release_date,
                album_total_tracks, album_type, track_duration_min) AS listing
  FROM track_source
), compared AS (
  SELECT *, lag(row_no) OVER earlier IS NOT NULL AND listing IS DISTINCT FROM lag(listing) OVER earlier AS changed,
         row_number() OVER (PARTITION BY track_id ORDER BY row_no DESC) AS latest
  FROM listed WINDOW earlier AS (PARTITION BY track_id ORDER BY row_no)
), counted AS (
  SELECT track_id, count(*) AS n_listings, count(*) FILTER (changed) AS n_changes FROM compared GROUP BY track_id
)
SELECT track_id, row_no, track_name, artist_name, album_id, album_name, album_release_date,
       track_popularity, track_duration_min, n_listings, n_changes
FROM compared JOIN counted USING (track_id) WHERE latest = 1

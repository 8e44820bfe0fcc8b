SELECT substring(album_release_date, 1, 7) AS routing_key, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share
FROM track_source GROUP BY 1

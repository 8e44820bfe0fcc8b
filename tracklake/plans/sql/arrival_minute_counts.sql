SELECT shard_id, date_trunc('minute', arrival_ts) AS window_start, count(*) AS n,
       sum(octet_length(data)) AS n_bytes
FROM track_messages GROUP BY 1, 2

SELECT shard_id, partition_key, count(*) AS n, max(arrival_ts) AS last_arrival_ts
FROM track_messages GROUP BY shard_id, partition_key

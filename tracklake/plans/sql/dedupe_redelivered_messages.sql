SELECT shard_id, seq_no, min(partition_key) AS partition_key, min(arrival_ts) AS arrival_ts
FROM track_messages GROUP BY shard_id, seq_no

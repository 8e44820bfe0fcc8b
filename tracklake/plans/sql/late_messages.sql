SELECT shard_id, seq_no, partition_key, sent_ts, arrival_ts,
       (epoch_us(arrival_ts) - epoch_us(sent_ts)) / 1000000.0 AS lag_seconds
FROM track_messages
WHERE sent_ts IS NOT NULL AND (epoch_us(arrival_ts) - epoch_us(sent_ts)) / 1000000.0 > 300

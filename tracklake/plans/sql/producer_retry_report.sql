WITH pairs AS (
  SELECT data, sent_ts, shard_id, seq_no, min(arrival_ts) AS arrival_ts,
         min(partition_key) AS partition_key, max(arrival_ts) AS last_ts
  FROM track_messages WHERE sent_ts IS NOT NULL
  GROUP BY data, sent_ts, shard_id, seq_no
)
SELECT arg_min(shard_id, (arrival_ts, shard_id, seq_no)) AS first_shard_id,
       arg_min(seq_no, (arrival_ts, shard_id, seq_no)) AS first_seq_no,
       arg_min(partition_key, (arrival_ts, shard_id, seq_no)) AS partition_key,
       count(*) AS n_copies, max(last_ts) AS last_arrival_ts
FROM pairs GROUP BY data, sent_ts HAVING count(*) >= 2

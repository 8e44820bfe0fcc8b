SELECT year, month, count(*) AS n,
       greatest(CAST(ceil(count(*) / 50000) AS BIGINT), 1) AS n_buckets,
       CAST(ceil(count(*) / greatest(ceil(count(*) / 50000), 1)) AS BIGINT) AS rows_per_bucket
FROM raw_tracks GROUP BY year, month

-- Records, keys and busiest key per stream shard, over distinct records.
WITH r AS (SELECT DISTINCT shard_id, sequence_number, partition_key FROM stream_records),
     k AS (SELECT shard_id, partition_key, count(*) AS n FROM r GROUP BY 1, 2),
     s AS (SELECT shard_id, sum(n) AS records, count(*) AS keys,
                  first(partition_key ORDER BY n DESC, partition_key ASC) AS top_key, max(n) AS top_n
           FROM k GROUP BY shard_id)
SELECT shard_id, records, keys, top_key, top_n / records AS top_key_share, records / sum(records) OVER () AS share
FROM s

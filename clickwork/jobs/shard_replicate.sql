WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, CAST(s AS INTEGER) AS shard, user_name, url, ts_ms FROM c, range(8) t(s)

WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, 0 AS shard FROM c

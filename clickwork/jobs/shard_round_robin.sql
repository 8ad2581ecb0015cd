WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, CAST((row_number() OVER (ORDER BY seq) - 1) % 64 AS INTEGER) AS shard FROM c

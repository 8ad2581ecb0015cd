WITH c AS (SELECT DISTINCT * FROM click_events) SELECT 'arrival' AS kind, seq, user_name, arrival_ms AS time_ms FROM c UNION ALL SELECT DISTINCT 'timer', CAST(NULL AS BIGINT), user_name, arrival_ms + 10000 FROM c

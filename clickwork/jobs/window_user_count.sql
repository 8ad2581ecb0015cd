WITH c AS (SELECT DISTINCT * FROM click_events) SELECT user_name, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) AS window_start_ms, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) + 5000 AS window_end_ms, count(*) AS cnt FROM c GROUP BY ALL

WITH c AS (SELECT DISTINCT * FROM click_events) SELECT (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start_ms, (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) + 10000 AS window_end_ms, count(DISTINCT user_name) AS uv FROM c GROUP BY ALL

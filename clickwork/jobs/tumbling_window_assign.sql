WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start_ms, (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) + 10000 AS window_end_ms FROM c

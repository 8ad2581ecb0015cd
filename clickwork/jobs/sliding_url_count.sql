WITH c AS (SELECT DISTINCT * FROM click_events), s AS (SELECT c.*, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) - o AS window_start_ms FROM c, (VALUES (0), (5000)) v(o)) SELECT url, count(*) AS cnt, window_start_ms, window_start_ms + 10000 AS window_end_ms FROM s GROUP BY url, window_start_ms

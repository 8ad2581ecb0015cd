WITH c AS (SELECT DISTINCT * FROM click_events), s AS (SELECT c.*, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) - o AS window_start_ms FROM c, (VALUES (0), (5000)) v(o)), k AS (SELECT window_start_ms, url, count(*) AS cnt FROM s GROUP BY ALL) SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, list({'url': url, 'cnt': cnt} ORDER BY cnt DESC, url ASC NULLS LAST) AS urls FROM k GROUP BY 1

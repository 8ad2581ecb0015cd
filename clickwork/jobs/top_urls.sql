WITH c AS (SELECT DISTINCT * FROM click_events), s AS (SELECT c.*, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) - o AS window_start_ms FROM c, (VALUES (0), (5000)) v(o)), k AS (SELECT window_start_ms, url, count(*) AS cnt FROM s GROUP BY ALL), r AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url ASC NULLS LAST) AS rank FROM k) SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, CAST(rank AS INTEGER) AS rank, url, cnt FROM r WHERE rank <= 2

WITH c AS (SELECT DISTINCT * FROM click_events), k AS (SELECT (ts_ms - (((ts_ms % 86400000) + 86400000) % 86400000)) AS day_start_ms, url, count(*) AS clicks, count(DISTINCT user_name) AS users FROM c WHERE url IS NOT NULL GROUP BY ALL), r AS (SELECT *, row_number() OVER (PARTITION BY day_start_ms ORDER BY clicks DESC, url) AS rank FROM k) SELECT day_start_ms, CAST(rank AS INTEGER) AS rank, url, clicks, users FROM r WHERE rank <= 10

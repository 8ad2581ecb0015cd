WITH c AS (SELECT DISTINCT * FROM click_events WHERE user_name IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms DESC, seq ASC) AS rn FROM c)
SELECT user_name, url, ts_ms, seq FROM r WHERE rn = 1

WITH c AS (SELECT DISTINCT * FROM click_events), r AS (SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY ts_ms DESC, seq ASC) AS rn FROM c) SELECT user_name, seq, url, ts_ms FROM r WHERE rn = 1

WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, 0 AS pos, user_name AS value FROM c UNION ALL SELECT seq, 1, CAST(ts_ms AS VARCHAR) FROM c

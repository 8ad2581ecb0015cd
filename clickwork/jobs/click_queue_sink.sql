WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, coalesce(user_name, 'null') || '-' || CAST(ts_ms AS VARCHAR) AS value FROM c

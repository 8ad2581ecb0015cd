WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, user_name, url, ts_ms FROM c WHERE user_name = 'tern_0412'

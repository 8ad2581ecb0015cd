WITH c AS (SELECT DISTINCT * FROM click_events) SELECT user_name, count(*) AS clicks, count(DISTINCT url) AS distinct_urls, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*) FILTER (WHERE channel = 'app') AS app_clicks FROM c WHERE user_name IS NOT NULL GROUP BY 1

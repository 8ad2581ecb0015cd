WITH c AS (SELECT DISTINCT * FROM click_events), rt AS (SELECT c.*, coalesce(r.route, 'main') AS route FROM c LEFT JOIN route_users r ON c.user_name = r.user_name) SELECT route, (ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) AS hour_start_ms, count(*) AS clicks, count(DISTINCT user_name) AS users FROM rt GROUP BY ALL

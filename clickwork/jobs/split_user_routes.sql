WITH c AS (SELECT DISTINCT * FROM click_events), rt AS (SELECT c.*, coalesce(r.route, 'main') AS route FROM c LEFT JOIN route_users r ON c.user_name = r.user_name) SELECT seq, route, user_name, url, ts_ms FROM rt

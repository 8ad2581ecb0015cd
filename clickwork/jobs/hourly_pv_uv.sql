WITH c AS (SELECT DISTINCT * FROM click_events), h AS (SELECT (ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) AS hour_start_ms, count(*) AS pv, count(DISTINCT user_name) AS uv, count(*) FILTER (WHERE channel = 'app') AS app_pv FROM c GROUP BY 1) SELECT hour_start_ms, pv, uv, CASE WHEN uv > 0 THEN pv / uv END AS ratio, app_pv FROM h

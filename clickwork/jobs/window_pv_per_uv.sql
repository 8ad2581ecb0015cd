WITH c AS (SELECT DISTINCT * FROM click_events), w AS (SELECT (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start_ms, count(*) AS pv, count(DISTINCT user_name) AS uv FROM c GROUP BY 1) SELECT window_start_ms, window_start_ms + 10000 AS window_end_ms, pv, uv, CASE WHEN uv > 0 THEN pv / uv END AS ratio FROM w

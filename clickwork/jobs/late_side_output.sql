WITH c AS (SELECT DISTINCT * FROM click_events), m AS (SELECT *, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx,
  (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start_ms FROM c),
r AS (SELECT *, window_start_ms + 10000 AS window_end_ms,
  CASE WHEN mx IS NULL OR mx < window_start_ms + 12000 THEN 'on_time'
       WHEN mx < window_start_ms + 72000 THEN 'late_update' ELSE 'too_late' END AS route FROM m) SELECT seq, user_name, url, ts_ms, window_start_ms FROM r WHERE route = 'too_late'

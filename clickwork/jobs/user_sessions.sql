WITH clicks AS (
  SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events WHERE user_name IS NOT NULL
), marked AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w > 1800000, true)::INT AS starts
  FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
), placed AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM marked
)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS clicks, count(DISTINCT url) AS pages,
  list(url ORDER BY ts_ms, seq)[1] AS entry_url, list(url ORDER BY ts_ms, seq)[-1] AS exit_url
FROM placed GROUP BY user_name, visit

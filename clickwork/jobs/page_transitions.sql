WITH clicks AS (
  SELECT DISTINCT seq, user_name, url, ts_ms FROM click_events WHERE user_name IS NOT NULL
), moves AS (
  SELECT user_name, lag(url) OVER w AS from_url, url AS to_url, ts_ms - lag(ts_ms) OVER w AS idle
  FROM clicks WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
)
SELECT from_url, to_url, count(*) AS moves, count(DISTINCT user_name) AS users
FROM moves WHERE idle <= 1800000 GROUP BY from_url, to_url

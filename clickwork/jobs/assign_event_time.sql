WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, make_timestamp(ts_ms * 1000) AS event_ts, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2001 AS watermark_ms FROM c

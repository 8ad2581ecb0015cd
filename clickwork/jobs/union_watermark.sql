WITH c AS (SELECT DISTINCT * FROM click_events), w AS (SELECT seq, channel, ts_ms, max(CASE WHEN channel = 'web' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS a, max(CASE WHEN channel = 'app' THEN ts_ms END) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS b FROM c) SELECT seq, channel, ts_ms, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) END AS watermark_ms FROM w

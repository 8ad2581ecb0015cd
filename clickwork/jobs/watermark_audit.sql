WITH c AS (SELECT DISTINCT * FROM click_events), w AS (SELECT seq, ts_ms, max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS watermark_ms FROM c) SELECT seq, ts_ms, watermark_ms, coalesce(ts_ms <= watermark_ms, false) AS behind FROM w

WITH pr AS (SELECT a.order_id, a.seq AS app_seq, g.seq AS gateway_seq, a.ts_ms AS app_ts_ms,
  g.ts_ms AS gateway_ts_ms, g.status FROM app_payments a JOIN gateway_payments g
  ON a.order_id = g.order_id AND abs(g.ts_ms - a.ts_ms) <= 5000),
o AS (SELECT 'matched' AS outcome, order_id, app_seq, gateway_seq, app_ts_ms, gateway_ts_ms FROM pr
  UNION ALL SELECT 'missing_third_party', order_id, seq, NULL, ts_ms, NULL FROM app_payments
    WHERE seq NOT IN (SELECT app_seq FROM pr)
  UNION ALL SELECT 'missing_app', order_id, NULL, seq, NULL, ts_ms FROM gateway_payments
    WHERE seq NOT IN (SELECT gateway_seq FROM pr)) SELECT (coalesce(app_ts_ms, gateway_ts_ms) - (((coalesce(app_ts_ms, gateway_ts_ms) % 86400000) + 86400000) % 86400000)) AS day_start_ms, count(*) FILTER (WHERE outcome = 'matched') AS matched, count(*) FILTER (WHERE outcome = 'missing_third_party') AS missing_third_party, count(*) FILTER (WHERE outcome = 'missing_app') AS missing_app FROM o GROUP BY 1

WITH pr AS (SELECT a.order_id, a.seq AS app_seq, g.seq AS gateway_seq, a.ts_ms AS app_ts_ms,
  g.ts_ms AS gateway_ts_ms, g.status FROM app_payments a JOIN gateway_payments g
  ON a.order_id = g.order_id AND abs(g.ts_ms - a.ts_ms) <= 5000) SELECT status, count(*) AS records, count(*) FILTER (WHERE seq IN (SELECT gateway_seq FROM pr)) AS matched_records FROM gateway_payments GROUP BY 1

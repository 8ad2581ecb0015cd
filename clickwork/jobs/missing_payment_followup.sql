WITH lone AS (
  SELECT 'app' AS side, seq, order_id, ts_ms FROM app_payments a WHERE NOT EXISTS (
    SELECT 1 FROM gateway_payments g WHERE g.order_id = a.order_id AND abs(g.ts_ms - a.ts_ms) <= 5000)
  UNION ALL
  SELECT 'gateway', seq, order_id, ts_ms FROM gateway_payments g WHERE NOT EXISTS (
    SELECT 1 FROM app_payments a WHERE g.order_id = a.order_id AND abs(g.ts_ms - a.ts_ms) <= 5000)
)
SELECT x.side, x.seq, x.order_id, x.ts_ms, y.seq AS partner_seq, y.ts_ms AS partner_ts_ms, y.ts_ms - x.ts_ms AS gap_ms
FROM lone x LEFT JOIN lone y ON x.order_id = y.order_id AND x.side <> y.side
QUALIFY row_number() OVER (PARTITION BY x.side, x.seq ORDER BY abs(y.ts_ms - x.ts_ms), y.ts_ms, y.seq) = 1

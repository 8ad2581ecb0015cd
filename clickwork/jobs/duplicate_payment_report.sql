WITH t AS (SELECT 'app' AS side, seq, order_id, ts_ms FROM app_payments UNION ALL SELECT 'gateway', seq, order_id, ts_ms FROM gateway_payments) SELECT side, order_id, count(*) AS records, min(seq) AS first_seq, max(seq) AS last_seq, min(ts_ms) AS min_ts_ms, max(ts_ms) AS max_ts_ms FROM t GROUP BY ALL HAVING count(*) >= 2

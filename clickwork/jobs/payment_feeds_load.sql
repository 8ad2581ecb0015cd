SELECT 'app' AS side, seq, order_id, source, CAST(NULL AS VARCHAR) AS status, ts_ms FROM app_payments UNION ALL SELECT 'gateway', seq, order_id, source, status, ts_ms FROM gateway_payments

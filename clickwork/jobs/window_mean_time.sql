WITH c AS (SELECT DISTINCT * FROM click_events), w AS (SELECT user_name, (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) AS window_start_ms, count(*) AS cnt, CAST(floor(sum(CAST(ts_ms AS HUGEINT)) / count(*)) AS BIGINT) AS m0, sum(CAST(ts_ms AS HUGEINT)) AS s FROM c GROUP BY ALL), w2 AS (SELECT *, CAST(CASE WHEN s >= 0 THEN s // cnt ELSE -((-s + cnt - 1) // cnt) END AS BIGINT) AS mean_ts_ms FROM w) SELECT user_name, window_start_ms, window_start_ms + 10000 AS window_end_ms, cnt, mean_ts_ms, regexp_replace(strftime(make_timestamp((mean_ts_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') AS mean_ts_text FROM w2

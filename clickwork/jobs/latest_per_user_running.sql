WITH c AS (SELECT DISTINCT * FROM click_events), r AS (SELECT seq, user_name, arg_max({'seq': seq, 'url': url, 'ts_ms': ts_ms}, {'t': ts_ms, 'ns': -seq}) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM c) SELECT seq, user_name, b.seq AS latest_seq, b.url AS latest_url, b.ts_ms AS latest_ts_ms FROM r

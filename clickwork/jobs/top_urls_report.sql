WITH c AS (SELECT DISTINCT * FROM click_events), s AS (SELECT c.*, (ts_ms - (((ts_ms % 5000) + 5000) % 5000)) - o AS window_start_ms FROM c, (VALUES (0), (5000)) v(o)), k AS (SELECT window_start_ms, url, count(*) AS cnt FROM s GROUP BY ALL), r AS (SELECT *, row_number() OVER (PARTITION BY window_start_ms ORDER BY cnt DESC, url ASC NULLS LAST) AS rank FROM k), t AS (SELECT window_start_ms + 10000 AS window_end_ms, string_agg('No. ' || rank || ' Url: ' || coalesce(url, 'null') || ' 访问量： ' || cnt || ' ' || chr(10), '' ORDER BY rank) AS body FROM r WHERE rank <= 2 GROUP BY 1) SELECT window_end_ms, '-------------' || chr(10) || '窗口结束时间' || regexp_replace(strftime(make_timestamp((window_end_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || chr(10) || body || '-------------' || chr(10) AS report FROM t

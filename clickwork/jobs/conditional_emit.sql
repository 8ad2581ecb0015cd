WITH c AS (SELECT DISTINCT * FROM click_events), e AS (SELECT seq, user_name, url, ts_ms, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' || regexp_replace(strftime(make_timestamp((ts_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS ev FROM c) SELECT seq, 0 AS pos, user_name || 'clicks' || coalesce(url, 'null') AS value FROM e WHERE user_name = 'quill_harbor' UNION ALL SELECT seq, 1, ev FROM e WHERE user_name = 'quill_harbor' UNION ALL SELECT seq, 0, user_name FROM e WHERE user_name = 'tern_0412' UNION ALL SELECT seq, 1, user_name FROM e WHERE user_name = 'tern_0412' UNION ALL SELECT seq, 2, ev FROM e WHERE user_name = 'tern_0412' UNION ALL SELECT seq, 0, ev FROM e WHERE user_name IS NULL OR user_name NOT IN ('quill_harbor', 'tern_0412')

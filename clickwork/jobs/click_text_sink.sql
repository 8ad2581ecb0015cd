WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d--%H') AS bucket, 'Event{user=''' || coalesce(user_name, 'null') || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' || regexp_replace(strftime(make_timestamp((ts_ms) * 1000), '%Y-%m-%d %H:%M:%S.%g'), '0{1,2}$', '') || '}' AS line FROM c

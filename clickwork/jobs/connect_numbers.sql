SELECT seq, '第一' || coalesce(CAST(value AS VARCHAR), 'null') AS text FROM int_feed UNION ALL SELECT seq, '第二' || coalesce(CAST(value AS VARCHAR), 'null') FROM long_feed

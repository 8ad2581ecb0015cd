WITH records AS (
  SELECT DISTINCT partition_id, msg_offset, msg_value FROM click_messages
  WHERE topic = 'clicks'
), fields AS (
  SELECT string_split(try(decode(msg_value)), ',') AS f FROM records
), clicks AS (
  SELECT regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS url,
    CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
      THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) END AS ts_ms
  FROM fields WHERE len(f) >= 3
), counts AS (
  SELECT url, ts_ms - ((ts_ms % 10000) + 10000) % 10000 AS window_start_ms, count(*) AS cnt
  FROM clicks WHERE ts_ms IS NOT NULL GROUP BY 1, 2
)
SELECT url, window_start_ms, window_start_ms + 10000 AS window_end_ms, cnt,
  'UrlViewCount{url=''' || url || ''', count=' || cnt
  || ', windowStart=' || strftime(make_timestamp(window_start_ms * 1000), '%Y-%m-%d %H:%M:%S.0')
  || ', windowEnd=' || strftime(make_timestamp((window_start_ms + 10000) * 1000), '%Y-%m-%d %H:%M:%S.0') || '}' AS value
FROM counts

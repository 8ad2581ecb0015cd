WITH split_lines AS (SELECT line_id, string_split(value, ',') AS f FROM log_lines),
trimmed AS (SELECT *, len(f) AS n,
  regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
  regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
  regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM split_lines),
typed AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS tv FROM trimmed),
p AS (SELECT *, CASE WHEN n < 3 THEN 'missing_field' WHEN tv IS NULL THEN 'bad_time' ELSE 'ok' END AS status FROM typed) SELECT line_id, CASE WHEN status = 'ok' THEN u END AS user_name, CASE WHEN status = 'ok' THEN r END AS url, CASE WHEN status = 'ok' THEN tv END AS ts_ms, status FROM p

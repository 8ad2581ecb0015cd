WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM c

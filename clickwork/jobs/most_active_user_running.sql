WITH c AS (SELECT DISTINCT * FROM click_events), k AS (SELECT seq, user_name, count(*) OVER (PARTITION BY user_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM c), l AS (SELECT seq, arg_max({'u': user_name, 'c': cnt}, {'c': cnt, 's': seq}) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b FROM k) SELECT seq, b.u AS leader_user, b.c AS leader_cnt FROM l

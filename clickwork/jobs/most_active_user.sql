WITH c AS (SELECT DISTINCT * FROM click_events), u AS (SELECT user_name, count(*) AS cnt, max(seq) AS last_seq FROM c GROUP BY 1) SELECT user_name, cnt, last_seq FROM u ORDER BY cnt DESC, last_seq DESC LIMIT 1

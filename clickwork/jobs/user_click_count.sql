WITH c AS (SELECT DISTINCT * FROM click_events) SELECT user_name, count(*) AS cnt FROM c GROUP BY 1

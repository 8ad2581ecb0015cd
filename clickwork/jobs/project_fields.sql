WITH c AS (SELECT DISTINCT * FROM click_events) SELECT seq, user_name, url, CAST(1 AS BIGINT) AS one FROM c

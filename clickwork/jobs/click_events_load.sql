WITH c AS (SELECT DISTINCT * FROM click_events) SELECT *, user_name IS NOT NULL AND url IS NOT NULL AS valid FROM c

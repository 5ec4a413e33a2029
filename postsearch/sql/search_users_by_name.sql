SELECT CAST(row_number() OVER (ORDER BY followers_count DESC NULLS LAST, user_id ASC NULLS FIRST) AS INTEGER) AS rank,
       user_id, name, screen_name, followers_count
FROM user_docs WHERE name LIKE '%ea%'
ORDER BY followers_count DESC NULLS LAST, user_id ASC NULLS FIRST
LIMIT 100

SELECT CAST(row_number() OVER (ORDER BY followers_count DESC NULLS LAST, user_id ASC NULLS FIRST) AS INTEGER) AS rank,
       user_id, screen_name, name, followers_count
FROM user_docs
ORDER BY followers_count DESC NULLS LAST, user_id ASC NULLS FIRST
LIMIT 10

SELECT user_id, count(*) AS post_rows, count(DISTINCT tweet_id) AS posts
FROM tweet
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM user_docs WHERE user_id IS NOT NULL)
GROUP BY user_id

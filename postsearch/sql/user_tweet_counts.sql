SELECT t.user_id,
       count(DISTINCT t.tweet_id) AS posts,
       count(DISTINCT CASE WHEN t.retweet_id IS NULL THEN t.tweet_id END) AS originals,
       count(DISTINCT CASE WHEN t.retweet_id IS NOT NULL THEN t.tweet_id END) AS reposts,
       min(t.created_at) AS first_post, max(t.created_at) AS last_post,
       bool_or(u.user_id IS NOT NULL) AS has_profile
FROM tweet t LEFT JOIN (SELECT DISTINCT user_id FROM user_docs) u ON u.user_id = t.user_id
WHERE t.user_id IS NOT NULL
GROUP BY t.user_id

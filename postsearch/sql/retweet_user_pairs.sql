WITH o AS (
  SELECT DISTINCT tweet_id, user_id AS author_id FROM tweet
  WHERE retweet_id IS NULL AND tweet_id IS NOT NULL AND user_id IS NOT NULL
)
SELECT r.user_id, o.author_id, count(DISTINCT r.tweet_id) AS reposts
FROM tweet r JOIN o ON o.tweet_id = r.retweet_id
WHERE r.user_id IS NOT NULL AND r.retweet_id IS NOT NULL
GROUP BY r.user_id, o.author_id

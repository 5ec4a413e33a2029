SELECT retweet_id, count(*) AS reposts, min(created_at) AS first_repost
FROM tweet
WHERE retweet_id IS NOT NULL
  AND retweet_id NOT IN (SELECT tweet_id FROM tweet WHERE tweet_id IS NOT NULL)
GROUP BY retweet_id

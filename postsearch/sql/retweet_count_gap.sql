WITH o AS (
  SELECT tweet_id, max(retweet_count) AS retweet_count FROM tweet
  WHERE retweet_id IS NULL AND tweet_id IS NOT NULL GROUP BY tweet_id
), c AS (
  SELECT retweet_id, count(DISTINCT tweet_id) AS stored_retweets FROM tweet
  WHERE retweet_id IS NOT NULL AND tweet_id IS NOT NULL GROUP BY retweet_id
)
SELECT o.tweet_id, o.retweet_count, c.stored_retweets, o.retweet_count - c.stored_retweets AS gap
FROM o JOIN c ON c.retweet_id = o.tweet_id

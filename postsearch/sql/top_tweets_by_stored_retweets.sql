WITH o AS (
  SELECT DISTINCT tweet_id FROM tweet WHERE retweet_id IS NULL AND tweet_id IS NOT NULL
), c AS (
  SELECT retweet_id, count(DISTINCT tweet_id) AS n FROM tweet
  WHERE retweet_id IS NOT NULL AND tweet_id IS NOT NULL GROUP BY retweet_id
), v AS (
  SELECT o.tweet_id, coalesce(c.n, 0) AS stored_retweets FROM o LEFT JOIN c ON c.retweet_id = o.tweet_id
)
SELECT CAST(row_number() OVER (ORDER BY stored_retweets DESC, tweet_id ASC) AS INTEGER) AS rank,
       tweet_id, stored_retweets
FROM v ORDER BY stored_retweets DESC, tweet_id ASC LIMIT 10

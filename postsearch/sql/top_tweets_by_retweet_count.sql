WITH v AS (
  SELECT tweet_id, max(retweet_count) AS retweet_count
  FROM tweet WHERE retweet_id IS NULL AND tweet_id IS NOT NULL GROUP BY tweet_id
  HAVING max(retweet_count) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY retweet_count DESC, tweet_id ASC) AS INTEGER) AS rank,
       tweet_id, retweet_count
FROM v ORDER BY retweet_count DESC, tweet_id ASC LIMIT 10

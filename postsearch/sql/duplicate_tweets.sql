WITH v AS (
  SELECT tweet_id, count(*) AS n FROM tweet WHERE tweet_id IS NOT NULL
  GROUP BY tweet_id, user_id, created_at, text, source, quote_count, reply_count, retweet_count, favorite_count, filter_level, lang, retweet_id
)
SELECT tweet_id, sum(n) AS copies, count(*) AS variants FROM v GROUP BY tweet_id HAVING sum(n) > 1

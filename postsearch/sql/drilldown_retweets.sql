WITH m AS (
  SELECT * FROM tweet
  WHERE text LIKE '%the%'
    AND created_at BETWEEN TIMESTAMP '2022-09-05 00:00:00' AND TIMESTAMP '2022-09-25 00:00:00'
), top AS (
  SELECT * FROM m ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, created_at ASC NULLS FIRST, text ASC NULLS FIRST, source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST, retweet_count ASC NULLS FIRST, favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST, retweet_id ASC NULLS FIRST LIMIT 100
)
SELECT r.retweet_id, r.tweet_id, r.user_id, r.created_at, r.text, u.name, u.screen_name
FROM tweet r LEFT JOIN user_docs u ON u.user_id = r.user_id
WHERE r.retweet_id IN (SELECT tweet_id FROM top)

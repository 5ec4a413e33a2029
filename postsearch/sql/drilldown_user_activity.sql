WITH m AS (
  SELECT * FROM tweet
  WHERE text LIKE '%the%'
    AND created_at BETWEEN TIMESTAMP '2022-09-05 00:00:00' AND TIMESTAMP '2022-09-25 00:00:00'
), top AS (
  SELECT * FROM m ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, created_at ASC NULLS FIRST, text ASC NULLS FIRST, source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST, retweet_count ASC NULLS FIRST, favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST, retweet_id ASC NULLS FIRST LIMIT 100
), rows AS (
  SELECT DISTINCT * FROM tweet WHERE user_id IN (SELECT user_id FROM top WHERE user_id IS NOT NULL)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, tweet_id DESC NULLS LAST,
      text DESC NULLS LAST, source DESC NULLS LAST, quote_count DESC NULLS LAST, reply_count DESC NULLS LAST,
      retweet_count DESC NULLS LAST, favorite_count DESC NULLS LAST, filter_level DESC NULLS LAST,
      lang DESC NULLS LAST, retweet_id DESC NULLS LAST) AS pos
  FROM rows
)
SELECT user_id, CAST(pos AS INTEGER) AS pos, tweet_id, created_at, text, retweet_count, retweet_id
FROM ranked WHERE pos <= 20

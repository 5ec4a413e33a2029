SELECT CAST(rank AS INTEGER) AS rank, tweet_id, user_id, created_at, text, retweet_count FROM (
  SELECT *, row_number() OVER (ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, created_at ASC NULLS FIRST, text ASC NULLS FIRST, source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST, retweet_count ASC NULLS FIRST, favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST, retweet_id ASC NULLS FIRST) AS rank
  FROM tweet WHERE contains(lower(text), lower('Update'))
) WHERE rank <= 100

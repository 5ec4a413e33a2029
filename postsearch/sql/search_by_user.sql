SELECT CAST(rank AS INTEGER) AS rank, tweet_id, user_id, name, followers_count, created_at, text FROM (
  SELECT t.*, u.name, u.followers_count,
         row_number() OVER (ORDER BY u.followers_count DESC NULLS LAST, t.tweet_id ASC NULLS FIRST,
           t.user_id ASC NULLS FIRST, t.created_at ASC NULLS FIRST, t.text ASC NULLS FIRST, t.source ASC NULLS FIRST,
           t.quote_count ASC NULLS FIRST, t.reply_count ASC NULLS FIRST, t.retweet_count ASC NULLS FIRST,
           t.favorite_count ASC NULLS FIRST, t.filter_level ASC NULLS FIRST, t.lang ASC NULLS FIRST,
           t.retweet_id ASC NULLS FIRST) AS rank
  FROM tweet t JOIN user_docs u ON u.user_id = t.user_id
  WHERE t.text IS NOT NULL AND u.name LIKE '%ea%'
) WHERE rank <= 100

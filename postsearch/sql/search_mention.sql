WITH h AS (
  SELECT lower(screen_name) AS handle FROM user_docs WHERE followers_count IS NOT NULL
  ORDER BY followers_count DESC, user_id ASC LIMIT 1
), m AS (
  SELECT t.* FROM tweet t, h
  WHERE list_contains(list_transform(regexp_extract_all(t.text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1), lambda x: lower(x)), h.handle)
)
SELECT CAST(rank AS INTEGER) AS rank, tweet_id, user_id, created_at, text FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, tweet_id DESC, user_id ASC NULLS FIRST, text ASC NULLS FIRST,
      source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST, retweet_count ASC NULLS FIRST,
      favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST, retweet_id ASC NULLS FIRST) AS rank
  FROM m
) WHERE rank <= 100

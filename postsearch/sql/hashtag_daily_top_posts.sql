WITH p AS (
  SELECT DISTINCT tweet_id, lower(v) AS tag
  FROM tweet, unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1)) AS u(v)
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL
), best AS (
  SELECT tag FROM p GROUP BY tag ORDER BY count(*) DESC, tag ASC LIMIT 1
), m AS (
  SELECT t.*, best.tag, CAST(t.created_at AS DATE) AS day FROM tweet t, best
  WHERE list_contains(list_transform(regexp_extract_all(t.text,
        '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1), lambda x: lower(x)), best.tag)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY retweet_count DESC NULLS LAST,
      tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, created_at ASC NULLS FIRST, text ASC NULLS FIRST,
      source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST,
      favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST,
      retweet_id ASC NULLS FIRST) AS rank
  FROM m
)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, tweet_id, user_id, created_at, text, retweet_count
FROM r WHERE rank <= 10

WITH t AS (
  SELECT DISTINCT tweet_id, user_id, CAST(created_at AS DATE) AS day, lower(v) AS tag
  FROM tweet, unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1)) AS u(v)
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL
)
SELECT day, tag, count(DISTINCT tweet_id) AS posts, count(DISTINCT user_id) AS authors
FROM t GROUP BY day, tag

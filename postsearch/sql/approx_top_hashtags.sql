WITH p AS (
  SELECT DISTINCT tweet_id, lower(v) AS tag
  FROM tweet, unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1)) AS u(v)
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL
), c AS (SELECT tag, count(*) AS est_posts FROM p GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY est_posts DESC, tag ASC) AS INTEGER) AS rank, tag, est_posts
FROM c ORDER BY est_posts DESC, tag ASC LIMIT 20

WITH p AS (
  SELECT DISTINCT tweet_id, lower(v) AS handle
  FROM tweet, unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS u(v)
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL
), c AS (SELECT handle, count(*) AS posts FROM p GROUP BY handle)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, handle ASC) AS INTEGER) AS rank, handle, posts
FROM c ORDER BY posts DESC, handle ASC LIMIT 10

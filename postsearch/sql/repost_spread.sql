WITH originals AS (
  SELECT tweet_id, min(created_at) AS posted_at FROM tweet
  WHERE retweet_id IS NULL AND tweet_id IS NOT NULL GROUP BY tweet_id
), rows AS (
  SELECT retweet_id AS original, tweet_id, user_id, created_at FROM tweet
  WHERE retweet_id IS NOT NULL AND tweet_id IS NOT NULL
), reposts AS (SELECT original, tweet_id, min(created_at) AS first_at FROM rows GROUP BY ALL),
spread AS (
  SELECT original, count(*) AS reposts, max(first_at) AS last_at,
         list_sort(list(first_at))[CAST(ceil(count(*) / 2) AS INTEGER)] AS half_at
  FROM reposts GROUP BY original
), audience AS (
  SELECT original, CAST(sum(followers_count) AS BIGINT) AS audience
  FROM (SELECT DISTINCT original, user_id FROM rows) JOIN user_docs USING (user_id) GROUP BY original
)
SELECT o.tweet_id, posted_at, reposts, half_at, last_at, coalesce(audience, 0) AS audience
FROM originals o JOIN spread s ON s.original = o.tweet_id LEFT JOIN audience a ON a.original = o.tweet_id

WITH c AS (
  SELECT user_id, count(DISTINCT tweet_id) AS posts
  FROM tweet WHERE user_id IS NOT NULL AND tweet_id IS NOT NULL GROUP BY user_id
), r AS (
  SELECT user_id, posts, row_number() OVER (ORDER BY posts DESC, user_id ASC) AS rank FROM c
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.user_id, u.screen_name, r.posts
FROM r LEFT JOIN user_docs u ON u.user_id = r.user_id
WHERE r.rank <= 10

WITH m AS (
  SELECT * FROM tweet
  WHERE text LIKE '%the%'
    AND created_at BETWEEN TIMESTAMP '2022-09-05 00:00:00' AND TIMESTAMP '2022-09-25 00:00:00'
    AND user_id IS NOT NULL
)
SELECT user_id, count(*) AS entries,
       list(struct_pack(created_at := created_at, favorite_count := favorite_count, reply_count := reply_count,
                        retweet_count := retweet_count, text := text)
            ORDER BY created_at DESC NULLS LAST, favorite_count DESC NULLS LAST, reply_count DESC NULLS LAST,
                     retweet_count DESC NULLS LAST, text DESC NULLS LAST) AS timeline
FROM (SELECT DISTINCT user_id, created_at, favorite_count, reply_count, retweet_count, text FROM m)
GROUP BY user_id

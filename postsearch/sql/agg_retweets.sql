SELECT r.retweet_id, count(*) AS retweet_rows,
       list(struct_pack(created_at := r.created_at, tweet_id := r.tweet_id, name := u.name, text := r.text)
            ORDER BY r.created_at DESC, r.tweet_id DESC NULLS LAST, r.text DESC NULLS LAST, u.name DESC NULLS LAST) AS retweets
FROM tweet r LEFT JOIN user_docs u ON u.user_id = r.user_id
WHERE r.retweet_id IS NOT NULL
GROUP BY r.retweet_id

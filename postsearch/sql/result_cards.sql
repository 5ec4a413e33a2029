WITH m AS (
  SELECT * FROM tweet
  WHERE text LIKE '%the%'
    AND created_at BETWEEN TIMESTAMP '2022-09-05 00:00:00' AND TIMESTAMP '2022-09-25 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY retweet_count DESC NULLS LAST, tweet_id ASC NULLS FIRST, user_id ASC NULLS FIRST, created_at ASC NULLS FIRST, text ASC NULLS FIRST, source ASC NULLS FIRST, quote_count ASC NULLS FIRST, reply_count ASC NULLS FIRST, retweet_count ASC NULLS FIRST, favorite_count ASC NULLS FIRST, filter_level ASC NULLS FIRST, lang ASC NULLS FIRST, retweet_id ASC NULLS FIRST) AS rank FROM m
), top AS (
  SELECT * FROM ranked WHERE rank <= 15
), rt AS (
  SELECT r.retweet_id,
         list(struct_pack(created_at := r.created_at, tweet_id := r.tweet_id, name := u.name, text := r.text)
              ORDER BY r.created_at DESC, r.tweet_id DESC, r.text DESC NULLS LAST, u.name DESC NULLS LAST) AS retweets
  FROM tweet r LEFT JOIN user_docs u ON u.user_id = r.user_id
  WHERE r.retweet_id IN (SELECT tweet_id FROM top)
  GROUP BY r.retweet_id
), tl AS (
  SELECT user_id,
         list(struct_pack(created_at := created_at, favorite_count := favorite_count, reply_count := reply_count,
                          retweet_count := retweet_count, text := text)
              ORDER BY created_at DESC NULLS LAST, favorite_count DESC NULLS LAST, reply_count DESC NULLS LAST,
                       retweet_count DESC NULLS LAST, text DESC NULLS LAST) AS timeline
  FROM (SELECT DISTINCT user_id, created_at, favorite_count, reply_count, retweet_count, text FROM m
        WHERE user_id IN (SELECT user_id FROM top))
  GROUP BY user_id
), j AS (
  SELECT t.*, u.name, u.screen_name, u.description, u.location, u.verified, u.followers_count,
         u.friends_count, u.favourites_count, u.profile_picture,
         coalesce(rt.retweets, []) AS all_retweets,
         coalesce(tl.timeline, []) AS full_timeline
  FROM top t
  LEFT JOIN user_docs u ON u.user_id = t.user_id
  LEFT JOIN rt ON rt.retweet_id = t.tweet_id
  LEFT JOIN tl ON tl.user_id = t.user_id
), p AS (
  SELECT *, coalesce(list_position(list_transform(full_timeline, lambda e: e.text), text), 0) AS self_pos
  FROM j
)
SELECT CAST(rank AS INTEGER) AS rank, tweet_id, created_at, coalesce(text, '') AS text,
       coalesce(source, '') AS source, coalesce(favorite_count, 0) AS favorite_count,
       coalesce(retweet_count, 0) AS retweet_count, coalesce(reply_count, 0) AS reply_count,
       coalesce(name, '') AS name, coalesce(screen_name, '') AS screen_name,
       coalesce(description, '') AS description, coalesce(location, '') AS location,
       coalesce(verified, false) AS verified, coalesce(followers_count, 0) AS followers_count,
       coalesce(friends_count, 0) AS friends_count, coalesce(favourites_count, 0) AS favourites_count,
       CASE WHEN profile_picture <> '' AND profile_picture IN (SELECT url FROM avatar_status WHERE status = 200)
            THEN profile_picture ELSE 'default.png' END AS avatar,
       len(all_retweets) > 0 AS has_retweets,
       list_slice(all_retweets, 1, 5) AS retweets,
       list_filter(full_timeline, lambda e, i: i <> self_pos) AS timeline
FROM p

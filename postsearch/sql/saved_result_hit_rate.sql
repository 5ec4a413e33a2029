WITH v AS (
  SELECT s.* FROM search_requests s
  WHERE regexp_full_match(time_period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(time_period_start, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_full_match(time_period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(time_period_end, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND param_name IN ('retweet_count', 'followers_count', 'favourites_count', 'friends_count', 'reply_count')
), d AS (
  SELECT count(*) AS n FROM (SELECT DISTINCT keyword, hashtag, username, time_period_start,
    time_period_end, param_name, sort_order FROM v)
)
SELECT (SELECT count(*) FROM search_requests) AS requests,
       (SELECT count(*) FROM v) AS valid_requests,
       d.n AS distinct_searches,
       (SELECT count(*) FROM v) - d.n AS saved_hits,
       CASE WHEN (SELECT count(*) FROM v) > 0
            THEN ((SELECT count(*) FROM v) - d.n) / (SELECT count(*) FROM v) ELSE 0.0 END AS hit_rate
FROM d

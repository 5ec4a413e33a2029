WITH p AS (
  SELECT request_id, sort_order, param_name,
    CASE WHEN regexp_full_match(time_period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_period_start, '%Y-%m-%d %H:%M:%S') END AS start_ts,
    CASE WHEN regexp_full_match(time_period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_period_end, '%Y-%m-%d %H:%M:%S') END AS end_ts
  FROM search_requests
), r AS (
  SELECT *, CASE WHEN start_ts IS NULL THEN 'bad_start' WHEN end_ts IS NULL THEN 'bad_end'
    WHEN param_name IS NULL OR param_name NOT IN ('retweet_count', 'followers_count', 'favourites_count', 'friends_count', 'reply_count')
    THEN 'bad_sort_key' END AS reason
  FROM p
)
SELECT request_id, reason IS NULL AS valid, reason, start_ts, end_ts,
       coalesce(sort_order = 'Ascending', false) AS ascending
FROM r

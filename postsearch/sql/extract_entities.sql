WITH t AS (SELECT tweet_id, text FROM tweet WHERE tweet_id IS NOT NULL AND text IS NOT NULL)
SELECT DISTINCT tweet_id, 'hashtag' AS kind, lower(v) AS value
FROM t, unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1)) AS u(v)
UNION
SELECT DISTINCT tweet_id, 'mention' AS kind, lower(v) AS value
FROM t, unnest(regexp_extract_all(text, '(?:^|[^A-Za-z0-9_])@([A-Za-z0-9_]+)', 1)) AS u(v)
UNION
SELECT DISTINCT tweet_id, 'url' AS kind, v AS value
FROM t, unnest(regexp_extract_all(text, '(?:^|[\t\n\x0B\f\r\x{85}\p{Z}])(https?://[^\t\n\x0B\f\r\x{85}\p{Z}]*)', 1)) AS u(v)

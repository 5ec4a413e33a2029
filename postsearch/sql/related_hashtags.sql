WITH t AS (
  SELECT DISTINCT tweet_id, lower(v) AS tag
  FROM tweet, unnest(regexp_extract_all(text, '(?:^|[^\p{L}\p{M}\p{N}_&/])#([\p{L}\p{M}\p{N}_]+)', 1)) AS u(v)
  WHERE tweet_id IS NOT NULL AND text IS NOT NULL
), n AS (SELECT tag, count(*) AS posts FROM t GROUP BY tag),
pairs AS (
  SELECT x.tag, y.tag AS related, count(*) AS together
  FROM t x JOIN t y ON x.tweet_id = y.tweet_id AND x.tag <> y.tag GROUP BY ALL
), close AS (
  SELECT p.*, together / (a.posts + b.posts - together) AS closeness
  FROM pairs p JOIN n a ON a.tag = p.tag JOIN n b ON b.tag = p.related
)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY closeness DESC, together DESC, related) AS INTEGER) AS rank,
       related, together, closeness
FROM close QUALIFY rank <= 10

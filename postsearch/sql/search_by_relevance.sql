WITH docs AS (
  SELECT DISTINCT tweet_id, text FROM tweet WHERE tweet_id IS NOT NULL AND text IS NOT NULL
), cut AS (
  SELECT tweet_id, text, list_filter(string_split_regex(lower(translate(text, 'İΣ', 'iσ')), '[^\p{L}\p{M}\p{N}]+'),
                                     lambda w: w <> '') AS words
  FROM docs
), totals AS (SELECT count(*) AS n_docs, avg(len(words)) AS mean FROM cut),
postings AS (
  SELECT tweet_id, text, len(words) AS length, word, count(*) AS f
  FROM cut, unnest(words) AS u(word) GROUP BY ALL
), df AS (SELECT word, count(*) AS n FROM postings GROUP BY word),
terms AS (
  SELECT DISTINCT keyword, word
  FROM search_requests, unnest(string_split_regex(lower(translate(keyword, 'İΣ', 'iσ')), '[^\p{L}\p{M}\p{N}]+')) AS u(word)
  WHERE word <> ''
), scored AS (
  SELECT keyword, tweet_id, text,
         round(sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))), 6) AS score
  FROM terms JOIN postings USING (word) JOIN df USING (word), totals GROUP BY ALL
)
SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY score DESC, tweet_id, text) AS INTEGER) AS rank,
       tweet_id, text, score
FROM scored QUALIFY rank <= 100

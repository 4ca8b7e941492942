-- Sentiment index of every landed run.
WITH t AS (SELECT DISTINCT title FROM raw_headlines WHERE title IS NOT NULL),
w AS (
  SELECT title, regexp_extract_all(title, '[A-Za-z0-9'']+') AS toks,
         regexp_matches(title, '\p{Ll}') AS mixed,
         least(length(title) - length(replace(title, '!', '')), 4) AS bangs
  FROM t
), w2 AS (
  SELECT *, list_transform(toks, lambda x: lower(x)) AS low FROM w
), e AS (
  SELECT title, toks, low, mixed, bangs, list_position(low, 'but') AS but_at,
         unnest(range(1, len(toks) + 1)) AS i
  FROM w2
), h AS (
  SELECT e.*, l.valence, sign(l.valence) AS sg FROM e JOIN lexicon l ON l.token = e.low[e.i]
), c AS (
  SELECT title,
    (valence
     + CASE WHEN regexp_matches(toks[i], '[A-Za-z]') AND NOT regexp_matches(toks[i], '[a-z]') AND mixed
            THEN 0.733 * sg ELSE 0 END
     + 0.293 * sg * (
         CASE WHEN i - 1 >= 1 AND low[i - 1] IN ('very', 'really', 'extremely', 'hugely', 'highly') THEN 1.0
              WHEN i - 1 >= 1 AND low[i - 1] IN ('slightly', 'somewhat', 'barely') THEN -1.0 ELSE 0 END
       + CASE WHEN i - 2 >= 1 AND low[i - 2] IN ('very', 'really', 'extremely', 'hugely', 'highly') THEN 0.95
              WHEN i - 2 >= 1 AND low[i - 2] IN ('slightly', 'somewhat', 'barely') THEN -0.95 ELSE 0 END
       + CASE WHEN i - 3 >= 1 AND low[i - 3] IN ('very', 'really', 'extremely', 'hugely', 'highly') THEN 0.9
              WHEN i - 3 >= 1 AND low[i - 3] IN ('slightly', 'somewhat', 'barely') THEN -0.9 ELSE 0 END))
    * pow(-0.74,
          (CASE WHEN i - 1 >= 1 AND (low[i - 1] IN ('not', 'no', 'never', 'without') OR suffix(low[i - 1], 'n''t')) THEN 1 ELSE 0 END)
        + (CASE WHEN i - 2 >= 1 AND (low[i - 2] IN ('not', 'no', 'never', 'without') OR suffix(low[i - 2], 'n''t')) THEN 1 ELSE 0 END)
        + (CASE WHEN i - 3 >= 1 AND (low[i - 3] IN ('not', 'no', 'never', 'without') OR suffix(low[i - 3], 'n''t')) THEN 1 ELSE 0 END))
    * CASE WHEN but_at IS NULL OR but_at = 0 THEN 1.0 WHEN i < but_at THEN 0.5 WHEN i > but_at THEN 1.5 ELSE 1.0 END
    AS v
  FROM h
), s AS (
  SELECT title, sum(CAST(round(v * 1000000) AS BIGINT)) / 1000000.0 AS raw_sum FROM c GROUP BY title
), scored AS (
  SELECT t.title,
         CASE WHEN s.title IS NULL THEN 0.0 ELSE
           (CASE WHEN s.raw_sum > 0 THEN s.raw_sum + 0.292 * w.bangs
                 WHEN s.raw_sum < 0 THEN s.raw_sum - 0.292 * w.bangs ELSE s.raw_sum END) END AS x
  FROM t JOIN w USING (title) LEFT JOIN s USING (title)
), f AS (
  SELECT title, CAST(round(CAST(x / sqrt(x * x + 15) AS DECIMAL(20, 12)), 4) AS FLOAT) AS sentiment_score FROM scored
),
scores AS (
SELECT title, sentiment_score,
       CASE WHEN CAST(sentiment_score AS DOUBLE) >= 0.05 THEN 'positive'
            WHEN CAST(sentiment_score AS DOUBLE) <= -0.05 THEN 'negative' ELSE 'neutral' END AS sentiment_label
FROM f
), rows AS (
  SELECT r.*, coalesce(sc.sentiment_score, 0.0) AS score, coalesce(sc.sentiment_label, 'neutral') AS label
  FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines) r
  LEFT JOIN scores sc ON sc.title = r.title
), b AS (
  SELECT batch_id, CAST(count(*) AS BIGINT) AS headlines,
         CAST(count(*) FILTER (WHERE label = 'positive') AS BIGINT) AS positive,
         CAST(count(*) FILTER (WHERE label = 'negative') AS BIGINT) AS negative,
         round_even((count(*) FILTER (WHERE label = 'positive') - count(*) FILTER (WHERE label = 'negative')) * 100.0 / count(*), 2) AS isi
  FROM rows GROUP BY batch_id
)
SELECT *, CASE WHEN isi > 5 THEN 'Bullish' WHEN isi < -5 THEN 'Bearish' ELSE 'Neutral' END AS isi_label FROM b

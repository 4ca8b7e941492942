-- Headlines, mean score and index per UTC publication day and broad sector.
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
), parsed AS (
  SELECT batch_id, pos, source, ingested_at, t,
         CASE WHEN t IS NULL OR t = '' THEN NULL ELSE coalesce(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(t, '0000') THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END, CASE WHEN regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$') THEN try_strptime(substr(t, 6), '%d %b %Y %H:%M:%S GMT') END) END AS published_ts,
         CASE WHEN t IS NULL OR t = '' THEN 'missing'
              WHEN coalesce(CASE WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(t, '0000') THEN timezone('UTC', try_cast(t AS TIMESTAMPTZ)) END, CASE WHEN regexp_matches(t, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT$') THEN try_strptime(substr(t, 6), '%d %b %Y %H:%M:%S GMT') END) IS NULL THEN 'invalid' ELSE 'ok' END AS status
  FROM (SELECT batch_id, pos, source, ingested_at, regexp_replace(published_at, '^[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS t FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines))
)
SELECT CAST(p.published_ts AS DATE) AS day,
CASE
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'tech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'software') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'ai') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'artificial intelligence') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'cloud') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'cybersecurity') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'semiconductor') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'startup') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'machine learning') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'deep learning') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'saas') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'api') THEN 'Technology'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'fintech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'payments') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'banking') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'crypto') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'blockchain') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'lending') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'insurtech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'neobank') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'defi') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'bitcoin') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'investment') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'fund') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'capital') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'ipo') THEN 'Fintech'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'health') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'biotech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'pharma') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'medical') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'clinical') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'drug') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'hospital') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'wellness') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'medtech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'genomics') THEN 'Healthcare'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'retail') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'ecommerce') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'consumer') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'fashion') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'food') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'beverage') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'marketplace') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'd2c') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'brand') THEN 'Consumer & Retail'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'edtech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'education') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'learning') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'university') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'school') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'training') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'skills') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'upskilling') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'mooc') THEN 'Education'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'cleantech') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'climate') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'solar') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'renewable') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'energy') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'sustainability') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'ev') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'battery') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'carbon') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'green') THEN 'CleanTech'
  WHEN contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'media') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'entertainment') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'gaming') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'streaming') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'content') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'music') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'film') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'podcast') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'creator') OR contains(lower(coalesce(r.title, '') || ' ' || coalesce(r.description, '')), 'metaverse') THEN 'Media & Entertainment'
  ELSE 'Other' END AS broad_sector,
       CAST(count(*) AS BIGINT) AS headlines, avg(CAST(score AS DOUBLE)) AS mean_score, round_even((count(*) FILTER (WHERE label = 'positive') - count(*) FILTER (WHERE label = 'negative')) * 100.0 / count(*), 2) AS isi
FROM rows r JOIN parsed p ON p.batch_id = r.batch_id AND p.pos = r.pos
WHERE p.status = 'ok'
GROUP BY ALL

-- Words whose daily count reaches three times their mean over the previous seven days.
WITH d AS (
  SELECT CAST(CASE WHEN regexp_matches(ingested_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$') AND NOT starts_with(ingested_at, '0000') THEN timezone('UTC', try_cast(ingested_at AS TIMESTAMPTZ)) END AS DATE) AS run_day, title FROM (SELECT DISTINCT batch_id, pos, title, description, sector, published_at, ingested_at, source, url FROM raw_headlines)
), w AS (
  SELECT run_day, unnest(list_distinct(list_filter(regexp_extract_all(lower(title), '[A-Za-z0-9'']+'), lambda x: length(x) >= 4))) AS word
  FROM d WHERE run_day IS NOT NULL
), c AS (SELECT run_day, word, count(*) AS cnt FROM w GROUP BY ALL),
b AS (
  SELECT c.run_day, c.word, c.cnt,
         coalesce((SELECT sum(p.cnt) FROM c p WHERE p.word = c.word AND p.run_day >= c.run_day - 7 AND p.run_day <= c.run_day - 1), 0) / 7.0 AS baseline
  FROM c WHERE c.cnt >= 20
)
SELECT run_day, word, CAST(cnt AS BIGINT) AS count, baseline, cnt / baseline AS ratio
FROM b WHERE baseline > 0 AND cnt / baseline >= 3
